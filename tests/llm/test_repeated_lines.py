"""Lines shared by many documents, against a plain version on texts made up here."""

import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from cardsentry.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines
from cardsentry.llm.weighted import join_weighted

DOCS = "doc_id long, text string, line string, places int"
FOLD = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(rows, min_documents=3, min_chars=20):
    holders = defaultdict(list)
    for doc, text, *_ in rows:
        for key in {line.strip(WHITE_SPACE).translate(FOLD) for line in (text or "").split("\n")}:
            if len(key) >= min_chars:
                holders[key].append(-1 if doc is None else doc)
    found = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        held = [holders.get(line.strip(WHITE_SPACE).translate(FOLD), ()) for line in lines]
        kept = [line for line, h in zip(lines, held, strict=True) if len(h) < min_documents or max(h) == (-1 if doc is None else doc)]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def test_repeated_lines_match_plain_version(spark):
    random.seed(4)
    common = ["All rights reserved by us", " all Rights reserved by US\t", "É très long, la même ligne", "é très long, la même ligne",
              "short", "", "\x0b  \r", "x" * 19, "y" * 20, "漢字" * 10]
    rows = [(i, "\n".join(random.choices([*common, f"only in {i} and nowhere else"], k=random.randint(0, 8))), "clash", 1) for i in range(60)]
    rows += [(None, common[0], "x", 1), (None, common[0], "x", 1), (7, common[0] + "\n" + common[8], "x", 1), (99, None, "x", 1),
             (100, "\n".join([common[0]] * 5000), "x", 1), rows[3], (101, "", "x", 1)]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain(rows)
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_heavy_and_light_keys_find_their_partner(spark):
    rows = spark.createDataFrame([(1, "a")] * 500 + [(k, "b") for k in range(2, 90)] + [(None, "c"), (500, "d")], "key long, value string")
    weights = spark.createDataFrame([(1, 5_000_000, "heavy")] + [(k, 1, "light") for k in range(2, 91)], "key long, n long, kind string")
    found = join_weighted(rows, weights, "key", "n")
    assert found.where("kind = 'heavy'").count() == 500 and found.where("kind = 'light' and value = 'b'").count() == 88
    assert found.count() == 588
