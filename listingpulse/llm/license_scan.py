"""Finds licence statements in whole texts with a positional index of rare words.

Licence names and statements are templates. An index keeps, for each template, the
places of its rarest words, where rarity is the number of documents of the corpus that
use a word. In a text, only these words are looked up. Each hit proposes where a
template would begin; places on which enough of its rare words agree are aligned with
the whole template, and count only if the template's key phrases stand there.

All of it runs as column expressions on the rows where they are: the corpus is read
twice and nothing but the word counts is shuffled. The index is a constant that these
expressions read, so they stay the same for a few templates or for thousands.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.words import TERM_BREAKS, terms


@dataclass(frozen=True)
class Template:
    """Words in [brackets] are key phrases, which must stand at their places; the rest may differ in part."""

    label: str
    text: str
    is_name: bool = False

    @cached_property
    def _words(self) -> list[tuple[str, bool]]:
        parts = re.split(r"[\[\]]", self.text)
        return [(w, i % 2 == 1) for i, part in enumerate(parts) for w in re.split(TERM_BREAKS, part.lower()) if w]

    @property
    def words(self) -> list[str]:
        return [w for w, _ in self._words]

    @property
    def key(self) -> list[int]:
        """Places of the key phrases' words."""
        return [i for i, (_, is_key) in enumerate(self._words) if is_key]


NAMES = (
    Template("gpl", "[gnu general public license]", is_name=True),
    Template("apache", "[apache license]", is_name=True),
    Template("cc-by", "[cc by]", is_name=True),
    Template("mit", "[mit license]", is_name=True),
)


def read_templates(text: str) -> tuple[Template, ...]:
    """Templates from lines "label: text"; empty lines and those that begin with # are left out."""
    lines = [line for line in text.splitlines() if line.strip() and not line.startswith("#")]
    return tuple(Template(*(part.strip() for part in line.split(":", 1))) for line in lines)


STATEMENTS = read_templates((files("listingpulse.llm") / "licenses.txt").read_text(encoding="utf-8"))

RARE_WORDS = 5
LEAST_COVER = 0.6
NAME_SCORE = 0.5
COLUMNS = ("license_words", "license_names", "license_statements", "license_score")

TEMPLATE_SHAPE = (
    "array<struct<label:string,is_name:boolean,words:array<string>,weights:array<double>,rare:array<int>,need:int,key:array<int>>>"
)
# A proposal is one number: the template times 2^40, plus 2^32, plus the word where it would begin (which may be below 0).
_TEMPLATE, _ZERO = 40, 1 << 32


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _text_list(values: list[str]) -> str:
    return ", ".join(map(_quoted, values))


def _constant(value: list, shape: str) -> str:
    """SQL for a nested value, which Spark reads once while it plans."""
    return f"from_json({_quoted(json.dumps(value))}, '{shape}')"


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> tuple[dict[str, int], int]:
    """How many rows of ``words`` (an array column ``words``) use each word of the vocabulary."""
    used = f"array_distinct(filter(words, w -> w in ({_text_list(vocabulary)})))"
    rows = words.select(F.explode(F.expr(f"concat({used}, array(''))")).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in rows.collect()}  # at most one row for each template word
    return counts, counts.pop("", 0)


def rare_places(template: Template, idf: dict[str, float]) -> list[int]:
    """Places of the template's rarest words; a name needs only its rarest one."""
    order = sorted(range(len(template.words)), key=lambda i: (-idf[template.words[i]], i))
    return sorted(order[: 1 if template.is_name else RARE_WORDS])


def index(templates: tuple[Template, ...], idf: dict[str, float]) -> tuple[list[dict], dict[str, list[int]]]:
    """The templates as :data:`TEMPLATE_SHAPE`, and each rare word's postings: proposals of a hit on word 0."""
    entries, postings = [], defaultdict(list)
    for number, template in enumerate(templates):
        words, rare = template.words, rare_places(template, idf)
        total = sum(idf[w] for w in words)
        entries.append({
            "label": template.label, "is_name": template.is_name, "words": words, "weights": [idf[w] / total for w in words],
            "rare": rare, "need": len(rare) // 2 + 1, "key": template.key,
        })
        for place in rare:
            postings[words[place]].append((number << _TEMPLATE) + _ZERO - place)
    return entries, dict(postings)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    names: tuple[Template, ...] = NAMES,
    statements: tuple[Template, ...] = STATEMENTS,
) -> DataFrame:
    """Adds to each row of ``docs`` what licences its whole text names.

    - ``license_words``: number of words
    - ``license_names``: every place of a name, array of struct(label, start), starts counted in words from 0
    - ``license_statements``: aligned statements, array of struct(label, start, cover); the start is
      that of the first key phrase, cover the share of the template's words there, weighted by rarity
    - ``license_score``: the best cover; 0.5 for a bare name, 0 without any

    Null and empty texts have no words and no places. Repeated rows are scanned each by itself.
    Columns with one of these four names are replaced, all others stay.
    """
    templates = (*names, *statements)
    vocabulary = sorted({w for t in templates for w in t.words})
    counts, n = document_frequencies(docs.select(terms(F.col(text)).alias("words")), vocabulary)
    idf = {w: math.log((n + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in vocabulary}
    entries, postings = index(templates, idf)

    looked_up = _text_list(list(postings))
    hits = (
        f"if(exists(words, w -> w in ({looked_up})),"
        f" filter(sequence(0, size(words) - 1), i -> words[i] in ({looked_up})), cast(array() as array<int>))"
    )
    of_word = f"{_constant(list(postings.values()), 'array<array<bigint>>')}[array_position(array({looked_up}), words[i]) - 1]"
    proposals = f"array_distinct(flatten(transform(hits, i -> transform({of_word}, p -> p + i))))"
    placed = (
        f"transform({proposals}, p -> struct({_constant(entries, TEMPLATE_SHAPE)}[cast(shiftright(p, {_TEMPLATE}) as int)] as t,"
        f" cast(p % {1 << _TEMPLATE} - {_ZERO} as int) as at))"
    )
    stands = "get(words, p.at + i) <=> p.t.words[i]"
    agreed = f"filter({placed}, p -> size(filter(p.t.rare, i -> {stands})) >= p.t.need and forall(p.t.key, i -> {stands}))"
    cover = f"aggregate(sequence(0, size(p.t.words) - 1), 0D, (sum, i) -> sum + if({stands}, p.t.weights[i], 0D))"
    found = f"transform({agreed}, p -> struct(p.t.label as label, p.at + p.t.key[0] as start, {cover} as cover, p.t.is_name as is_name))"
    nothing = "cast(array() as array<struct<label:string,start:int,cover:double,is_name:boolean>>)"

    kept = [c for c in docs.columns if c.lower() not in COLUMNS]
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), terms(F.col(text)).alias("words"))
        .withColumn("hits", F.expr(hits))
        .select("row", F.size("words").cast("long").alias("license_words"), F.expr(f"if(size(hits) = 0, {nothing}, {found})").alias("found"))
        .select(
            "row", "license_words",
            F.expr("transform(filter(found, p -> p.is_name), p -> struct(p.label, p.start))").alias("license_names"),
            F.expr(f"transform(filter(found, p -> not p.is_name and p.cover >= {LEAST_COVER}D), p -> struct(p.label, p.start, p.cover))").alias("license_statements"),
        )
        .withColumn(
            "license_score",
            F.expr(
                f"least(1D, greatest(coalesce(array_max(license_statements.cover), 0D),"
                f" if(size(license_names) > 0, {NAME_SCORE}D, 0D)))"
            ),
        )
        .select("row.*", *COLUMNS)
    )
