"""Feed files parsed in pieces give the records of the whole file."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from feedloom.plans import files
from feedloom.sources import pieces
from tests.compare import normalized


@pytest.mark.parametrize("part, size", [("sf0.01", 300), ("sf0.01", 1 << 20), ("odd", 40)])
def test_landed_files_in_pieces_equal_the_plain_parse(spark, data_dir, part, size):
    folder = os.path.join(data_dir, part)
    want = normalized(tuple(r) for r in files.csv_dialects(spark, folder).collect())
    assert normalized(tuple(r) for r in files.large_feed_load(spark, folder, size).collect()) == want and want


def made_up_feed(seed: int, quote: str, end: str) -> str:
    """Records whose quoted fields hold line ends, delimiters, doubled quotes and long texts."""
    rng = random.Random(seed)
    inner = ["a", "é", ",", "\n", "\r\n", quote * 2, " ", "long " * 30]

    def field() -> str:
        kind = rng.randrange(4)
        return ["", "x" * rng.randrange(9), f"in{quote}side", quote + "".join(rng.choices(inner, k=rng.randrange(12))) + quote][kind]

    lines = [",".join(field() for _ in range(rng.randrange(1, 6))) for _ in range(400)]
    return "\ufeffheader" + end + end.join(lines) + rng.choice(["", end])
