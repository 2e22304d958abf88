"""Exact copies over several deliveries. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from listingpulse.llm import exact_dedup
from listingpulse.llm.exact_dedup import find_copies, sha256, without_copies
from listingpulse.llm.storage import fresh_folder

SHAPE = "doc_id long, text string"
DELIVERIES = [
    [(5, "one  text"), (6, "another"), (7, "one text"), (None, "no id"), (None, None)],
    [(1, "one text"), (5, "new"), (6, "third"), (8, "new"), (9, "no id"), (10, "")],
    [],
    [(2, "third"), (3, "last"), (5, "another"), (5, "last\n")],
]


@pytest.mark.parametrize("digest", [sha256, lambda text: (text == "one text").cast("string")])
def test_no_text_stays_twice_over_all_deliveries(spark, digest):
    seen, first, sizes = fresh_folder(spark, "seen"), {}, {}
    for number, rows in enumerate(DELIVERIES):
        for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
            text = " ".join((text or "").split())
            first.setdefault(text, (number, i))
            sizes[text] = sizes.get(text, 0) + 1
        expected = []
        for i, text in rows:
            text = " ".join((text or "").split())
            expected.append((str(i), str(first[text][1]), sizes[text], first[text] == (number, i)))
        found = find_copies(spark.createDataFrame([(i, (t or "").strip()) for i, t in rows], SHAPE), digest=digest, seen=seen, delivery=number)
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found.collect()) == sorted(expected)


def test_a_failed_delivery_can_be_repeated(spark, monkeypatch):
    seen = fresh_folder(spark, "seen")
    docs = [spark.createDataFrame(rows, SHAPE) for rows in ([(1, "a"), (2, "b")], [(3, "b"), (4, "c"), (5, "c")])]
    assert sorted(r.text for r in without_copies(docs[0], seen, 1).collect()) == ["a", "b"]
    state = exact_dedup.digest_state
    for when in ("before the state has it", "after"):

        def fails(*args):
            if when == "after":
                state(*args)
            raise RuntimeError("lost")

        monkeypatch.setattr(exact_dedup, "digest_state", fails)
        with pytest.raises(RuntimeError):
            without_copies(docs[1], seen, 2)
    monkeypatch.undo()
    assert [r.doc_id for r in without_copies(docs[1], seen, 2).collect()] == [4]


def test_only_files_with_hits_are_read_back(spark):
    seen = fresh_folder(spark, "seen")
    for number in range(3):
        find_copies(spark.createDataFrame([(number, f"text {number}")], SHAPE), seen=seen, delivery=number)
    entry = spark.createDataFrame([(0, "none")], "delivery int, locator string").limit(0)
    assert exact_dedup.located_texts(entry, seen, entry.schema).count() == 0
    found = find_copies(spark.createDataFrame([(9, "text 1")], SHAPE), seen=seen, delivery=3).first()
    assert (found.keep_id, found.group_size, found.kept) == (1, 2, False)
