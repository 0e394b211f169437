"""Fuzz test strict JSON parsing against Python's parser, using randomly corrupted synthetic documents."""

import json
import random

import pytest

from chatgauge.functions.json_objects import parse_object
from tests.support import apply_to_texts

DOCUMENT = r'{"text": "a\"\u00e9 b", "other": {"x": [1, null, "]"]}, "count": 12, "items": [{"k": ""}, 2.5], "z": true}'


def generate_corrupted_documents(count):
    rng = random.Random(9)
    documents = [DOCUMENT[:end] for end in range(len(DOCUMENT) + 1)]
    for _ in range(count):
        characters = list(DOCUMENT)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.choice([0, 1, 1, 6, 20])] = rng.choice(
                ["", *'{}[]",:\\ \t\n0e-.x']
            )
        documents.append("".join(characters))
    return documents


def parse_json_object(document):
    try:
        parsed = json.loads(document)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.mark.parametrize(
    "fields",
    [
        "text string",
        "text string, count bigint, z double, other double",
        "text string, items array<string>",
    ],
)
def test_parse_object_matches_python_parser_on_validity_and_text_field(spark, fields):
    documents = generate_corrupted_documents(30_000)
    for document, parsed in zip(
        documents,
        apply_to_texts(spark, parse_object("text", fields), documents),
        strict=True,
    ):
        expected = parse_json_object(document)
        assert (parsed is None) == (expected is None), document
        if expected is not None and isinstance(expected.get("text"), str | None):
            assert parsed["text"] == expected.get("text"), document
