"""Repairing conversations and their prefix trie against plain versions, on turns made up here."""

import heapq
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from cardsentry.llm import conversation_repair
from cardsentry.llm.conversation_repair import cheapest_edits, repair_conversations, repair_summary
from cardsentry.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, parent string"


def tried_in_turn(turns):
    """The cheapest edits by trying ever dearer ones, without merging any."""
    tried, found = [(0, "", 0, "")], []
    while tried:
        cost, edits, i, roles = heapq.heappop(tried)
        if found and cost > found[0][0]:
            return min(found)
        if 2 * i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        ways = [(5, "I", i, r) for r in "ua"] if len(edits) < i + 2 else []
        if 2 * i < len(turns):
            role, fault = turns[2 * i:2 * i + 2]
            ways.append((2, "D", i + 1, ""))
            if fault in ".t":
                ways += [(5 * (fault == "t") + price, edit, i + 1, r) for price, edit, r in ((0, "K", role), (1, "R", "u"), (1, "R", "a"))]
        for price, edit, j, role in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(tried, (cost + price, edits + edit, j, roles + role))
    return min(found)


def test_cheapest_edits_match_trying_all():
    random.seed(1)
    for _ in range(400):
        turns = "".join(random.choice("suua-") + random.choice("...tbd") for _ in range(random.randint(0, 6)))
        assert cheapest_edits(turns) == tried_in_turn(turns), turns


def test_long_conversations_are_cut_without_a_trace(monkeypatch):
    random.seed(2)

    def whole(turns, run):
        monkeypatch.setattr(conversation_repair, "SOUND_RUN", run)
        repair = conversation_repair._Repair(1)
        parts = [repair.add(i, role, str(i), str(i).encode(), fault) for i, (role, fault) in enumerate(turns)]
        parts = [p for p in parts if p] + [repair.end()]
        return len(parts), sum(p[7] for p in parts), "".join(p[8] for p in parts), [t for p in parts for t in p[9]]

    for _ in range(60):
        role, turns = "user", []
        for _ in range(random.randint(100, 300)):
            odd = random.random() < 0.02
            turns.append((random.choice(["system", "user", "assistant", "other"]), random.choice(".bt")) if odd else (role, "."))
            if random.random() > 0.01:
                role = "assistant" if role == "user" else "user"
        cut, once = whole(turns, 24), whole(turns, 10**9)
        assert cut[1:] == once[1:] and cut[0] >= once[0] == 1


def plain_trie(turns, ids):
    """Every beginning of every conversation, spelled out."""
    whole = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        whole[conv] = [*whole.get(conv, []), ((role or ""), (text or ""))]
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[tuple(whole[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         sha256(",".join(str(c) for c in convs if len(whole[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("long", [0, 150])
def test_trie_matches_all_beginnings(spark, long):
    """Copies, prolonged copies and long common beginnings reach over several shards."""
    random.seed(3)
    rows = [(5, None, None, None, "x"), (5, 0, "user", "é", "x")]
    for conv in range(10, 130):
        turns = [("user", "Same start")] * (conv % 3 > 0) + [("assistant", "Yes")] * (conv % 3 > 1)
        turns += [("user", "loop")] * (long + conv % 2 if conv % 10 == 0 else 0)
        turns += [(random.choice(("user", "assistant")), random.choice("ab")) for _ in range(random.choice((0, 0, 1, 2, 5)))]
        rows += [(conv, i, role, text, "x") for i, (role, text) in enumerate(turns)]
    ids = [1, 2, *{r[0] for r in rows}]
    found = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert Counter(tuple(r) for r in found.collect()) == plain_trie(rows, ids)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_conversations(none).count() == repair_summary(none, none).count() == conversation_trie(none).count() == 0
    nameless = spark.createDataFrame([(None, 0, "user", "Hi.", "x")], TURNS)
    assert conversation_trie(nameless).count() == 0 and repair_conversations(nameless).count() == 1
