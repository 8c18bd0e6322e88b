"""A starter training set of labelled sentences for the PII model. All values are synthetic and randomly generated.

It covers what the patterns miss: mistyped card numbers, national phone numbers, identity numbers, credentials, and
names after a title or greeting. Extend or replace it with labelled rows from your own corpus.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Value templates. In braces, 9 is a digit, f a hexadecimal digit, A an uppercase letter, x a letter or digit, N a name,
# w a word and i a number below 256; "*" followed by a number sets the repeat count.
_VALUE_TEMPLATES = {
    "email": [
        "{w}@{w}.com",
        "{w}.{w}@{w}.{w}.org",
        "{w}.{9*2}@{w}{9}.{w}.net",
        "{N}_{w}{9*2}@{w}-{w}.de",
    ],
    "ip": ["{i}.{i}.{i}.{i}"],
    "card": ["{9*16}", "{9*15}", "{9*4} {9*4} {9*4} {9*4}", "{9*4}-{9*4}-{9*4}-{9*4}"],
    "phone": [
        "+{9} ({9*3}) {9*3}-{9*4}",
        "+{9*2} {9*3} {9*3} {9*4}",
        "({9*3}) {9*3}-{9*4}",
        "{9*3}-{9*3}-{9*4}",
    ],
    "identity": ["{9*3}-{9*2}-{9*4}"],
    "secret": ["{f*40}", "{f*32}", "{x*24}", "{x*36}", "{A*4}{9}{x*15}"],
    "name": ["{N} {N}", "{N} {N}", "{N}"],
}
_CONTEXT_TEMPLATES = {
    "email": ["_", "_", "mail: _", "<_>"],
    "ip": ["_", "_", "host _", "(_)"],
    "card": ["_", "_", "_", "card _", "Visa: _"],
    "phone": ["_", "_", "call _", "Tel: _"],
    "identity": ["_", "SSN _", "ssn: _"],
    "secret": [
        'token = "_"',
        "secret='_'",
        "password: _",
        "api_key=_",
        "Bearer _",
        '"key": "_"',
    ],
    "name": [
        "Mr _",
        "Dr. _",
        "Mrs. _",
        "Dear _,",
        "name is _",
        "Name: _",
        "Regards, _",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "{N} {N}",
        "{N} {N} {N}, Version {9}.{9}",
        "{A*2} {A*2}-{A*2} {9}.{9}",
        "{A*5} {A*3}",
        "{w}{N}",
        "{N}, {N}",
    ),
    *(
        "{i}",
        "{9*4}",
        "{9*6}",
        "{i} {i}",
        "{i}.{9*2}",
        "{i},{9*3},{9*3}",
        "{i}%",
        "+{i}",
        "({9*4})",
        "{9*4}-{9*4}",
    ),
    *(
        "{9*4}-{9*2}-{9*2}",
        "{9*2}.{9*2}.{9*4}",
        "{9*2}/{9*2}/{9*4}",
        "{9*2}:{9*2}",
        "{9}.{i}.{9}",
        "page {i}-{i}",
    ),
    *(
        "order {9*10}",
        "ISBN {9*13}",
        "commit {f*40}",
        "checksum: {f*32}",
        "{w}{9}",
        "{A}{9*2}",
        "{f*7}",
        "{i} {w}",
    ),
    *(
        "{w}.{w}",
        "https://www.{w}.org/{w}",
        "{w}-{w}",
        "{w}_{w}",
        "@{w}",
        "{w}'s",
        '"{w}"',
        '{w} = "{w}"',
        "({w})",
    ),
    *(
        "the key {w}",
        "a secret",
        "token of",
        "call {w}",
        "name {w}",
        "dear {w}",
        "miss {w}",
        "card {w}",
        "{w}: {N}",
    ),
]
_ALPHABETS = {"9": string.digits, "f": "0123456789abcdef", "A": string.ascii_uppercase}
_ALPHABETS["x"] = string.ascii_letters + string.digits


def create_synthetic_examples(
    spark: SparkSession, num_rows: int = 1200, seed: int = 0
) -> DataFrame:
    """Create a DataFrame of labelled examples from :func:`generate_example_rows`."""
    texts, spans = zip(*generate_example_rows(num_rows, seed))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, pa.list_(span_type))})
    )


def generate_example_rows(
    num_rows: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate texts that mix filler words, hard negatives and PII, each with its spans (kind, start, end)."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(num_rows)]


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    is_noisy = rng.random() < 0.1
    for _ in range(rng.randint(1, 8)):
        draw = rng.random()
        if draw < 0.2:
            kind = rng.choice(list(_VALUE_TEMPLATES))
            prefix, _, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).rpartition("_")
            value = _fill_template(rng.choice(_VALUE_TEMPLATES[kind]), rng)
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        elif draw < 0.45:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        else:
            text += _fill_template(
                "{N}" if not text or text.rstrip()[-1] in ".!?" else "{w}", rng
            )
        noise = rng.choice("!#$%&*?") * rng.randint(2, 3) + " "
        text += (
            noise
            if is_noisy
            else rng.choices([" ", ", ", ". ", ".\n", " | "], [20, 3, 4, 2, 1])[0]
        )
    return (
        text.upper()
        if is_noisy and rng.random() < 0.5 and "name" not in str(spans)
        else text
    ).rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        code, count = match[1], int(match[2] or 1)
        if code in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[code], k=count))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return {"w": word, "N": word.capitalize(), "i": str(rng.randrange(256))}[code]

    return re.sub(r"\{(\w)(?:\*(\d+))?\}", fill_placeholder, template)
