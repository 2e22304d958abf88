"""Corpus operators against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from listingpulse.llm.decontamination import find_items, without_benchmark
from listingpulse.llm.exact_dedup import find_copies, without_copies
from listingpulse.llm.license_scan import scan_licenses
from listingpulse.llm.near_dedup import NearDuplicates, find_near_duplicates, possible_pairs, without_near_duplicates
from listingpulse.llm.pii import find_personal_data
from listingpulse.llm.repeated_passages import find_repeated_passages
from listingpulse.llm.source_mixing import Mixture, mix_sources
from listingpulse.llm.storage import fresh_folder
from listingpulse.llm.token_counts import count_tokens
from listingpulse.llm.toxicity import score_texts, train, without_toxic
from listingpulse.llm.warc import read_records, write_archive

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ra se ti vo xu za ne".split()]
SHAPE = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage = prose(1, 70)
    long = prose(2, 300).split()
    edited = " ".join([*long[:150], "other", *long[151:]])
    return [
        None, "", "  ", "one", " ".join(long), edited, " ".join(long).replace(" ", "\n"), f"{prose(3, 90)} {passage} {prose(4, 20)}",
        f"{prose(5, 30)} {passage}", prose(6, 4000), "Same text", "Same  text", "é🙂 it's <|endoftext|> 'll\t\t x", "x" * 9000,
        "Released under the MIT License. GNU General Public License", "mail a.b@c.de or 10.0.0.256 +1 (212) 555-0199, 4111 1111 1111 1111",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i else None) for i, t in enumerate(texts)], SHAPE)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_licences(docs, empty):
    rows = by_id(scan_licenses(docs))
    assert [(p.label, p.start) for p in sorted(rows[14].license_names, key=lambda p: p.start)] == [("mit", 3), ("gpl", 5)]
    assert rows[0].license_words == 0 and rows[4].license_score == 0 and rows[14].license_score >= 0.5
    assert scan_licenses(empty).count() == 0


def test_tokens_equal_the_library(docs, texts, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = by_id(count_tokens(docs, path))
    for i, text in enumerate(texts):
        assert rows[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), i
        assert rows[i].n_bytes == len((text or "").encode())
    assert count_tokens(empty, path).count() == 0


def test_toxicity_on_documents_not_seen(spark, empty):
    bad = ["grumok", "grumot", "grumex", "stupid"]
    rows = [(i, prose(i, 60) + (f" {bad[i % 4]} {prose(i + 9000, 9)}" if i % 3 == 0 else ""), "a") for i in range(600)]
    docs = spark.createDataFrame(rows, SHAPE)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scores = by_id(score_texts(docs, train(docs, labels)))
    right = sum((scores[i].toxicity >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190
    assert without_toxic(docs, labels).columns == docs.columns
    assert score_texts(docs.limit(3), train(empty, labels)).where("toxicity < 0.5").count() == 3


def test_shared_passages(docs, empty):
    rows = {(r.doc_id, r.begin, r.end) for r in find_repeated_passages(docs).collect()}
    assert {(7, 90, 160), (8, 30, 100), (4, 0, 300), (6, 0, 300)} <= rows
    assert not {r[0] for r in rows} & {0, 1, 2, 3, 9, 13}
    assert find_repeated_passages(empty).count() == 0


def repeated_words(texts: list[str], least: int = 50) -> dict[tuple[int, int], int]:
    """Each word (text, place) within a window that another text has too, and the smallest id of those."""
    places = {}
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - least + 1):
            places.setdefault(tuple(words[at : at + least]), []).append((i, at))
    found = {}
    for spots in places.values():
        for i, at in spots:
            others = [j for j, _ in spots if j != i]
            for k in range(at, at + least) if others else ():
                found[i, k] = min([found.get((i, k), others[0]), *others])
    return found


def test_shared_passages_among_many_that_begin_alike(spark):
    passage = prose(1, 60)
    texts = [" ".join(f"{prose(100 + i, 5)} {passage}" for i in range(100)), f"{prose(7, 20)} {passage}"]
    words = prose(8, 150).split()
    for i in range(120):  # versions of one text, each with a few other words
        version = words[:]
        for k in random.Random(i).sample(range(150), 3):
            version[k] = f"new{i % 40}x{k}"
        texts.append(" ".join(version))
    texts += [f"{prose(9, 9)} {'so ' * n}{prose(10, 40)}" for n in (12, 15, 70, 130)]
    expected = repeated_words(texts)
    rows = find_repeated_passages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.begin, r.end)} == set(expected)
    for r in rows:
        assert r.other_id == min(expected[r.doc_id, k] for k in range(r.begin, r.end))


def near_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_even_if_groups_are_divided(spark, empty):
    rows = {}
    for family in range(3):
        words = prose(family, 120).split()
        for i in range(14):
            words = words[:]
            words[random.Random(i).randrange(120)] = f"new{i}"
            rows[len(rows)] = " ".join(words)
    rows |= {90: None, 91: "a b", 92: "A b", 93: "", 94: rows[3]}
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows.items()], SHAPE)
    expected = near_components(rows)
    for how in (NearDuplicates(), NearDuplicates(most_in_task=5, pivots=2)):
        assert {r.doc_id: r.component_id for r in find_near_duplicates(docs, how).collect()} == expected
    assert find_near_duplicates(empty).count() == 0


def test_pages_of_one_template_are_not_all_compared(spark):
    template = prose(1, 160)
    rows = {i: f"{template} {prose(50 + i, 40)}" for i in range(200)}  # two pages are about two thirds alike
    rows |= {200 + i: f"{rows[i]} more{i}" for i in range(0, 200, 20)}
    how = NearDuplicates(most_in_task=16, pivots=2)
    texts = spark.createDataFrame([(i, i, t) for i, t in rows.items()], "own long, doc_id long, text string")
    pairs = {tuple(sorted(r)) for r in possible_pairs(texts, how).collect()}
    assert {(i, 200 + i) for i in range(0, 200, 20)} <= pairs and len(pairs) < 100
    found = find_near_duplicates(texts.select("doc_id", "text"), how)
    assert {i: r.component_id for i, r in by_id(found).items()} == {i: i % 200 for i in rows}


def test_mixture_reads_all_and_keeps_to_the_limit(spark, empty):
    docs = spark.createDataFrame([(i, prose(i, 20), None if i < 10 else "big" if i < 800 else "small") for i in range(900)], SHAPE)
    rows = mix_sources(docs, Mixture(most_passes=3, block_tokens=500)).collect()
    times = Counter(r.doc_id for r in rows)
    assert len(times) == 900 and max(times.values()) <= 3 and all(0 <= r.position <= 1 for r in rows)
    assert abs(sum(r.n_tokens for r in mix_sources(docs, Mixture(budget=5000, most_passes=9)).collect()) - 5000) < 200
    assert mix_sources(empty).count() == 0


def test_benchmark_windows(spark, docs, texts, empty):
    item = " ".join(texts[9].split()[100:130])
    items = spark.createDataFrame([(1, item), (2, "one"), (3, None), (4, "not in any of them")], "item_id long, text string")
    rows = by_id(find_items(docs, items))
    assert (rows[9].n_hit, rows[9].items) == (30, ["1"]) and (rows[3].n_hit, rows[3].items) == (1, ["2"])
    assert sum(r.n_hit > 0 for r in rows.values()) == 2 and rows[0].n_words == 0
    assert without_benchmark(docs, items).count() == len(texts) - 2
    assert find_items(empty, items).count() == 0 and by_id(find_items(docs, items.limit(0)))[9].n_hit == 0


def benchmark_hits(text: str | None, items: dict[str, str], window: int = 10) -> tuple[int, int, list[str]]:
    """Words, words inside item windows, and the items found, by comparing every place with every window."""
    terms = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    words, hit, names = terms(text), set(), set()
    for name, item in items.items():
        own = terms(item)
        for at in range(max(len(own) - window + 1, min(len(own), 1))):
            part = own[at : at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    names.add(name)
    return len(words), len(hit), sorted(names)


def test_benchmark_windows_equal_a_plain_search_in_one_pass_or_many(spark):
    pieces = [prose(i, 14) for i in range(12)]
    items = {str(i): f"{prose(100 + i, 5)} {pieces[i]}, {pieces[(i + 1) % 12].upper()}" for i in range(12)}
    items |= {"20": "Ünïque wörd", "21": items["3"], "22": "?!", "23": pieces[5]}
    rows = [(i, f"{prose(200 + i, 7)} {pieces[i % 12]} {pieces[(i + i % 3) % 12]} {'ünïque; Wörd' if i % 5 == 0 else ''}") for i in range(40)]
    rows += [(40, None), (41, ""), (None, pieces[0]), (7, "a repeated id"), (42, f"{prose(300, 60_000)} {pieces[2]}"), (43, pieces[1][:-3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([*items.items(), (None, pieces[0]), ("24", None)], "item_id string, text string")
    expected = sorted(((i is None, i or 0, *benchmark_hits(t, items)) for i, t in rows))
    near = []
    for most in (1 << 19, 60):
        found = find_items(docs, tests, most_windows=most).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, r.items) for r in found) == expected
        near.append(sorted((r.doc_id or -1, r.n_near) for r in found))
    assert near[0] == near[1]


def test_personal_data(docs, texts, empty):
    found = by_id(find_personal_data(docs))[15].shaped
    assert [(s.kind, texts[15][s.start : s.end]) for s in found] == [("email", "a.b@c.de"), ("phone", "+1 (212) 555-0199"), ("card", "4111 1111 1111 1111")]
    assert find_personal_data(empty).count() == 0


def test_exact_copies_even_with_a_weak_digest(docs, texts, empty):
    first, sizes = {}, Counter()
    same = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    for i, t in enumerate(same):
        first.setdefault(t, i)
        sizes[t] += 1
    for digest in ({}, {"digest": lambda text: (text == "one").cast("string")}):
        rows = by_id(find_copies(docs, **digest))
        assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {i: (first[t], sizes[t], first[t] == i) for i, t in enumerate(same)}
    assert without_copies(docs).count() == len(first) and find_copies(empty).count() == 0


def test_archives_give_back_what_went_in(spark):
    html = {1: "a" * 2000, 2: "a" * 2000, 3: None, 4: "", 5: "short", 6: "short", 7: "é" * 400_000}
    folder = fresh_folder(spark, "archive")
    pages = spark.createDataFrame([(i, "http://x.example/\n", t) for i, t in html.items()], "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_records(write_archive(pages, folder), folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}
    assert all(bytes(rows[i].payload) == (t or "").encode() for i, t in html.items() if i != 1)


def test_learned_identifiers_follow_sure_contexts(spark):
    # Keys, numbers and names are made up for the test.
    key = lambda i: "".join(random.Random(i).choices("0123456789abcdef", k=40))
    rows = [f'{prose(i, 9)} token = "{key(i)}" {prose(i + 99, 9)}' for i in range(12)]
    rows += [f'{prose(70, 5)} TOKEN =\n"user-20417733" {prose(71, 5)}']  # no shape, but a sure context
    rows += [f"{prose(200 + i, 9)} the {random.Random(i).randrange(10**15, 10**16)} {prose(300 + i, 9)}" for i in range(60)]
    rows += [f"{prose(500 + i, 6)} the +1 (212) 555-01{i:02d} {prose(i, 4)}" for i in range(12)]
    rows += [f"{prose(600, 5)} commit {key(99)} {prose(601, 5)}"]
    docs = spark.createDataFrame([(None if i < 2 else 7 if i < 4 else i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = find_personal_data(docs).where("size(learned) > 0").collect()
    assert sorted(s.value for r in found for s in r.learned) == sorted([*map(key, range(12)), "user-20417733"])
    assert all(rows_text[s.start : s.end] == s.value for r in found if r.doc_id is not None and r.doc_id > 7 for s in r.learned for rows_text in [rows[r.doc_id]])
    assert all(len(r.learned) == 1 for r in found)


def test_stages_with_missing_repeated_and_large_ids(spark):
    item = prose(40, 12)
    big = 2**53 + 1
    rows = [
        (None, "same text", 1), (None, "same text", 2), (5, "same  text", 3), (5, "other", 4), (5, "other", 5), (0, prose(41, 30), 6),
        (None, f"{prose(42, 9)} {item}", 7), (big, prose(43, 30), 8), (big - 1, f"{item} {prose(44, 9)}", 9), (9, None, 10), (10, "", 11), (None, None, 12),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id int")  # a column name that the stages use, too
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = lambda df: sorted(r.row_id for r in df.collect())
    assert left(without_benchmark(docs, items)) == [1, 2, 3, 4, 5, 6, 8, 10, 11, 12]
    assert [r.n_hit for r in find_items(docs, items).where(f"doc_id = {big - 1}").collect()] == [12]
    for stage in (without_copies, without_near_duplicates):
        kept = stage(docs)
        assert kept.columns == docs.columns
        texts = Counter(" ".join((r.text or "").split()) for r in kept.collect())
        assert set(texts) == {" ".join((t or "").split()) for _, t, _ in rows}
        assert all(n == 1 for t, n in texts.items() if t)
    alone = find_near_duplicates(docs).where("doc_id is null").collect()
    assert len(alone) == 4 and all(r.kept and r.component_id is None for r in alone)


def test_large_buckets_lose_no_links(spark):
    """All texts share a bucket, which is divided; pairs within it are found in any case."""
    shared_part = prose(1, 400)
    rows = {i: f"{shared_part} {prose(50 + i, 150)}" for i in range(18)}
    rows |= {100 + i: f"{rows[i]} tail{i}" for i in range(18)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    how = NearDuplicates(bands=40, rows=1, least_agreement=0.999, most_in_task=4, pivots=1)  # signatures never help
    assert {i: r.component_id for i, r in by_id(find_near_duplicates(docs, how)).items()} == near_components(rows)


def test_near_duplicates_of_long_texts_share_no_task(spark):
    long = [prose(i, 3000) for i in range(3)]
    rows = {10 * k + i: f"{text} tail{i}" for k, text in enumerate(long) for i in range(6)} | {90: prose(9, 3000)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for most in (2000, 7000):  # less than one text, and two of them
        found = find_near_duplicates(docs, NearDuplicates(most_shingles=most))
        assert {i: r.component_id for i, r in by_id(found).items()} == {i: i // 10 * 10 for i in rows}
