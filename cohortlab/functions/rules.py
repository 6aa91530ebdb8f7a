"""Conjunctive rules over a fixed list of attributes.

A rule is an array with one element per attribute: a required value, ``?`` (matches any value) or
``Φ`` (matches nothing). Sets of positions are encoded as bitmasks, and a rule's *shape* is the
bitmask of the positions it constrains. Methods take column names and unroll the loop over
positions so that the expressions stay eligible for code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    exists,
    expr,
    flatten,
    size,
    transform,
    when,
)

ANY, NONE = "?", "Φ"
SEPARATOR = "|"
# Per-concept aggregates hold at most one entry per bitmask, so this limit bounds their size.
MAX_ATTRIBUTES = 16


@dataclass(frozen=True)
class RuleSpace:
    """Hypothesis space defined by the number of attributes and the positive class label."""

    width: int = 8
    positive_label: str = "Yes"

    def __post_init__(self):
        if not 1 <= self.width <= MAX_ATTRIBUTES:
            raise ValueError(f"rules can have 1 to {MAX_ATTRIBUTES} attributes")

    @property
    def all_positions(self) -> int:
        return 2**self.width - 1

    def is_rule(self) -> Column:
        """Check that ``attrs`` has exactly ``width`` elements and no nulls."""
        non_null_mask = self.positions("get(attrs, {i}) is not null")
        return (non_null_mask == self.all_positions) & (size("attrs") == self.width)

    def is_example(self) -> Column:
        """Check that ``attrs`` has exactly ``width`` elements and no null, ``ANY`` or ``NONE``."""
        # Evaluates to null when the array contains a null but no marker.
        has_marker = array_contains("attrs", ANY) | array_contains("attrs", NONE)
        return has_marker.eqNullSafe(False) & (size("attrs") == self.width)

    def example_defect(self) -> Column:
        """Return the validation error for a row that fails :meth:`is_example`."""
        attrs = col("attrs")
        return (
            when(attrs.isNull(), "no attributes")
            .when(size(attrs) != self.width, f"not exactly {self.width} attributes")
            .when(~self.is_rule(), "an attribute is missing")
            .otherwise(f"'{ANY}' and '{NONE}' are not values")
        )

    def each(self, template: str) -> Column:
        """Build an array by evaluating the SQL ``template`` at each zero-based position ``{i}``."""
        return expr(
            f"array({', '.join(template.format(i=i) for i in range(self.width))})"
        )

    def positions(self, template: str) -> Column:
        """Return the bitmask of positions ``{i}`` where the SQL predicate ``template`` is true."""
        bits = (f"if({template.format(i=i)}, {1 << i}, 0)" for i in range(self.width))
        return expr(" + ".join(bits))

    def shape(self, rule_col: str) -> Column:
        return self.positions(f"get({rule_col}, {{i}}) <> '{ANY}'")

    def objections(self, rule_col: str, values_col: str) -> Column:
        """Return the bitmask of mismatched positions, which is 0 if the rule covers the values."""
        return self.positions(
            f"get({rule_col}, {{i}}) not in ('{ANY}', get({values_col}, {{i}}))"
        )

    def restrict(self, values_col: str, shape_col: str) -> Column:
        """Build the unique rule of the given shape that covers the values."""
        return self.each(
            f"if(bit_get({shape_col}, {{i}}) = 1, get({values_col}, {{i}}), '{ANY}')"
        )

    def exclude(self, shapes: Column, mismatch_mask: Column) -> Column:
        """Specialize minimal ``shapes`` into the minimal shapes that overlap ``mismatch_mask``.

        Folding this over a concept's negative examples is Berge's minimal hitting set algorithm.
        """

        def overlaps(shape: Column) -> Column:
            return shape.bitwiseAND(mismatch_mask) != 0

        def is_minimal(candidate: Column) -> Column:
            return ~exists(
                shapes, lambda s: overlaps(s) & (s.bitwiseAND(candidate) == s)
            )

        def specialize(shape: Column) -> Column:
            mismatch_bits = F.filter(self.each("shiftleft(1, {i})"), overlaps)
            specialized = F.filter(
                transform(mismatch_bits, lambda bit: shape + bit), is_minimal
            )
            return when(overlaps(shape), array(shape)).otherwise(specialized)

        return flatten(transform(shapes, specialize))


STANDARD_SPACE = RuleSpace()


def format_rule(rule: Column | str) -> Column:
    return concat_ws(SEPARATOR, rule)
