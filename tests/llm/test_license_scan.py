"""Licence statements against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from listingpulse.llm.license_scan import NAMES, STATEMENTS, Template, read_templates, scan_licenses


def plain_words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def places(text: str | None) -> list[tuple[str, int]]:
    """Every place of a name, by comparing all of them."""
    words = plain_words(text)
    return sorted((t.label, i) for t in NAMES for i in range(len(words)) if words[i : i + len(t.words)] == t.words)


def test_names_equal_a_plain_search(spark):
    pieces = ["GNU General", "Public License", "gnu general public license", "MIT", "license", "MIT-License", "cc", "by", "CC BY", "apache", "Apache\nLicense", "mıt", "K", "é", "?!"]
    texts = [" ".join(random.Random(i).choices(pieces, k=i % 40)) for i in range(200)]
    texts += [None, "", "mit " * 5000 + "license", "public license"]
    docs = spark.createDataFrame([(i % 150, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, license_url string, LICENSE_SCORE int")
    rows = scan_licenses(docs.withColumn("n", docs.text)).collect()
    assert sorted((r.n or "", r.license_words, sorted(map(tuple, r.license_names))) for r in rows) == sorted((t or "", len(plain_words(t)), places(t)) for t in texts)
    assert rows[0].license_url == "x" and rows[0].license_score <= 1 and "LICENSE_SCORE" not in rows[0].asDict()


def test_passages_may_differ_in_part_but_not_in_key_phrases(spark):
    isc = next(t for t in STATEMENTS if t.label == "isc")
    words = isc.text.replace("[", "").replace("]", "").split()
    changed = words[:6] + ["or"] + words[7:]
    other_key = ["Licence", *words[1:]]
    texts = [f"// Notice\n{' '.join(w)} some code" for w in (words, changed, other_key, words[:9])]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [(s.label, s.start, round(s.cover, 6)) for s in rows[0].license_statements] == [("isc", 1, 1.0)]
    assert [(s.label, s.start) for s in rows[1].license_statements] == [("isc", 1)] and rows[1].license_score < 1
    assert not rows[2].license_statements and not rows[3].license_statements


def test_hundreds_of_templates(spark):
    made_up = lambda i: " ".join(f"w{random.Random(i * 100 + k).randrange(3000)}" for k in range(30))
    templates = read_templates("# comment\n\n" + "\n".join(f"own-{i}: {made_up(i)} [key phrase {i}]" for i in range(400)))
    docs = spark.createDataFrame([(i, f"it's {made_up(i)}: Key phrase {i}.") for i in range(0, 400, 7)], "doc_id int, text string")
    found = scan_licenses(docs, statements=templates).collect()
    assert {r.doc_id: [tuple(s)[:2] for s in r.license_statements] for r in found} == {i: [(f"own-{i}", 32)] for i in range(0, 400, 7)}


def test_a_template_with_quotes_and_letters_beyond_ascii(spark):
    template = Template("d'or", "licence \"d'or\" [réservée à l'usage] privé")
    docs = spark.createDataFrame([("Licence d'or réservée à l'usage privé",)], "text string")
    assert [(s.label, s.start) for s in scan_licenses(docs, statements=(template,)).first().license_statements] == [("d'or", 3)]
