"""Seeded random test tables. All names, messages and corrupted lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

HOT_STUDENT, HOT_CLASS, HOT_CONCEPT = "S1", 7, 3
WORDS = (
    "aa bb cc dd ee ff gg ÉÉ ΟΔΟΣ İstanbul 12 x_y 日本 𝒜𝒜 ｚｚ e\u0301e it's i".split()
)
DATES = ["2024-02-29"] * 5 + [
    "2025-02-29",
    "0000-01-01",
    "0001-01-01",
    "２０２４-01-01",
]
TIMES = ["09:00"] * 3 + ["00:00", "23:59", "24:00", "10:60", "０9:00"]
VALUES = ("a", "b", "c")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "activity_log": generate_log_lines(rng),
        "roster": [
            (
                seq,
                _pick_skewed_key(rng, HOT_CLASS, rng.randrange(12)),
                _random_student_id(rng),
            )
            for seq in _ids(rng, 90)
        ],
        "score_records": [
            (f"S{number}", *_random_score_record(rng))
            for number in range(1, 30)
            if number % 9
        ],
        "score_changes": score_changes(rng),
        "exam_marks": [
            (key, _random_student_id(rng), _random_vector(rng, 12))
            for key in _ids(rng, 160)
        ],
        "messages": texts(rng, 90, ["Spam", "Not Spam", "Not Spam", "", None], "Once"),
        "reviews": texts(
            rng, 70, ["Positive", "Negative", "Positive ", "positive", None], ""
        ),
        "documents": texts(rng, 50, ["de", "en", "EN", "fr", None], "zu"),
        "model_weights": [
            ("aa", 0.5),
            ("bb", -0.5),
            ("cc", 0.0),
            ("dd", math.nan),
            ("οδος", 2.0),
        ],
        "embeddings": [(key, _random_vector(rng, 64)) for key in _ids(rng, 40)],
        "buyers": buyers(rng),
        "concept_examples": concept_examples(rng),
        "attribute_domains": [
            (pos, value) for pos in range(10) for value in VALUES[: 2 + pos % 2]
        ],
        "hypotheses": hypotheses(rng),
        "conversations": conversations(rng),
    }


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate unique, unordered, non-contiguous IDs that require a 64-bit integer type."""
    return rng.sample(range(-(2**40), 2**40), count)


def _pick_skewed_key(rng: random.Random, hot_key: object, other_key: object) -> object:
    return hot_key if rng.random() < 1 / 3 else other_key


def _random_student_id(rng: random.Random) -> str | None:
    return _pick_skewed_key(
        rng,
        HOT_STUDENT,
        rng.choice([None, "s2", "S3 ", *(f"S{n}" for n in range(2, 25))]),
    )


def _random_score_record(rng: random.Random) -> tuple:
    marks = [None, -1, 0, 59, 60, 60, 69, 70, 70, 84, 85, 85, 100, 100]
    return (
        rng.choice([None, "", " Ola Vik ", "Zoë Ng", "Bo"]),
        rng.choice(marks),
        rng.choice(marks),
        rng.choice([None, 79, 80, 80, 95, 95, 190]),
        rng.choice([None, 4, 5, 5, 5, 9, 9, 9]),
    )


def generate_log_lines(rng: random.Random, count: int = 400) -> list[tuple]:
    def generate_line() -> str:
        fields = [
            _pick_skewed_key(
                rng,
                HOT_STUDENT,
                rng.choice(["S01", "S２", *(f"S{n}" for n in range(2, 14))]),
            ),
            rng.choice(["Ola", "Ola", "ola", "Zoë", "x_²", "LOGIN"]),
            rng.choice(["LOGIN", "LOGIN", "LOGOUT", "LOGOUT", "SUBMIT_ASSIGNMENT"]),
            rng.choice(DATES),
            rng.choice(TIMES),
        ]
        if rng.random() < 0.15:
            bad_values = [
                "",
                "Ola Vik",
                "login",
                "9:00",
                "a | b",
                "\ufeffS1",
                "Zoe\u0308",
            ]
            fields[rng.randrange(5)] = rng.choice(bad_values)
        padding = rng.choice(["", "", "", "\t", "\u2003 ", "\x1c", "\x85", "\u2028"])
        line = (
            padding + rng.choice([" | ", " | ", "|", "\xa0|\t"]).join(fields) + padding
        )
        return line if rng.random() < 0.95 else rng.choice(["", " \t", "\ufeff" + line])

    return [
        (seq, f"day-{rng.randrange(6)}.log", generate_line())
        for seq in _ids(rng, count)
    ]


def score_changes(rng: random.Random) -> list[tuple]:
    changes = [
        (
            change_id,
            datetime(2026, 9, 1) + timedelta(microseconds=rng.randrange(4)),
            rng.choice([_random_student_id(rng), f"S{rng.randrange(25, 35)}"]),
            *_random_score_record(rng),
            rng.choice([None, False, False, True]),
        )
        for change_id in _ids(rng, 60)
    ]
    return changes + rng.sample(changes, 10)


def _maybe_corrupt(rng: random.Random, values: list, bad_values: list) -> list | None:
    if rng.random() > 0.12:
        return values
    corrupted = [*values[:-1], rng.choice(bad_values)]
    return rng.choice(
        [None, [], values[1:], values + values[:1], corrupted, corrupted, corrupted]
    )


def _random_vector(rng: random.Random, dim: int) -> list[float] | None:
    baseline = rng.gauss(60, 15)
    values = [float(int(baseline + rng.gauss(0, 2 + i % 12))) for i in range(dim)]
    duplicate_vector = [float(i) for i in range(dim)]
    return _maybe_corrupt(
        rng,
        duplicate_vector if rng.random() < 0.05 else values,
        [None, math.nan, -math.inf],
    )


def texts(rng: random.Random, count: int, labels: list, rare_label: str) -> list[tuple]:
    def generate_text() -> str | None:
        words = rng.choices(WORDS, k=rng.choice([0, 1, 2, 3, 8, 8, 600]))
        text = rng.choice([" ", ", ", "\n", "-"]).join(
            [*words, f"c{rng.randrange(200)}"]
        )
        return _pick_skewed_key(
            rng, "AA aa bb!", rng.choice([text] * 8 + [None, "", "? 🙂 a"])
        )

    keys = _ids(rng, count)
    return [
        (keys[0], generate_text(), rare_label),
        *((key, generate_text(), rng.choice(labels)) for key in keys[1:]),
    ]


def buyers(rng: random.Random) -> list[tuple]:
    rows = []
    for buyer_id in _ids(rng, 70):
        label = rng.choice(["Yes", "Yes", "No", "No", "maybe", None])
        unseen_categories = ["new"] if label is None else []
        age = rng.choice(["10", "2", "old", "Old", *unseen_categories])
        income = rng.choice(["", "low", "low ", 'it\'s \\ "high"', "𝒜", "ｚ", None])
        rows.append((buyer_id, age, income, rng.choice(["No", "Yes"]), "fair", label))
    return rows


def concept_examples(rng: random.Random, count: int = 500) -> list[tuple]:
    rows = []
    for seq in _ids(rng, count):
        concept_id = _pick_skewed_key(rng, HOT_CONCEPT, rng.randrange(40))
        attrs = rng.choices(VALUES, [6, 1, 1], k=8)
        is_positive = all(
            attrs[(concept_id + offset) % 8] == "a" for offset in range(concept_id % 4)
        )
        noisy_label = (
            rng.choice(["yes", "No", None])
            if rng.random() < 0.1 and concept_id % 2 == 0
            else None
        )
        label = rng.choice(
            [noisy_label or ("Yes" if is_positive else "No")] * 5 + [None]
        )
        rows.append(
            (seq, concept_id, _maybe_corrupt(rng, attrs, [None, "?", "Φ"]), label)
        )
    return rows


def conversations(rng: random.Random) -> list[tuple]:
    """Generate conversations with invalid roles and missing, blank, duplicate or truncated turns."""
    roles = ["user", "assistant"] * 3 + ["system", None]
    messages = ["Aa bb.", "Cc dd?", "日本!", "Ee ff", " ", "", None]
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(messages))
        for conv_id in _ids(rng, 30)
        for turn in rng.sample([*range(8), None], rng.randint(1, 7))
    ]


def hypotheses(rng: random.Random) -> list[tuple]:
    def generate_rule() -> list[str] | None:
        return _maybe_corrupt(
            rng, rng.choices(["?", *VALUES, "Φ"], [40, 12, 1, 1, 1], k=8), [None]
        )

    return [
        (key, _pick_skewed_key(rng, HOT_CONCEPT, rng.randrange(44)), generate_rule())
        for key in _ids(rng, 250)
    ]
