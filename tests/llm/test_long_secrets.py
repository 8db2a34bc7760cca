"""Secret scans of texts with very many matches or very long strings; all credentials are made up."""

import base64
import random
import re

from quarry.llm import secrets


def test_many_matches_and_long_strings_keep_their_places(spark):
    pick = random.Random(3)
    many = "".join(f"é{'x' * pick.randint(0, 5)} token: {'k' * pick.randint(1, 20)}, " for _ in range(20_000))
    image = "<img src=" + base64.b64encode(pick.randbytes(300_000)).decode() + ">"
    found = {r["id"]: r["spans"] for r in secrets.find_secrets(spark.createDataFrame([(1, many), (2, image)], "id int, text string"), id_col="id").collect()}
    assert [(s["start"], s["end"]) for s in found[1]] == [m.span() for m in re.finditer("token: k+", many) if m.end() - m.start() >= 15]
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]] == [(3, 9, len(image) - 1)]
