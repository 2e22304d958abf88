"""Finds personal data in whole texts, and learns from it where more identifiers stand.

Addresses, card and phone numbers have shapes that a pattern and a check can confirm, and so have
long hexadecimal keys. These are the seeds. The last three words and signs before a seed are a
lexical pattern; where many different seeds stand behind one pattern, other things with digits
that stand there are likely identifiers too. Patterns and instances form a graph, and their scores
are found in turns: a pattern is as good as its instances, and an instance as likely as
the other patterns around it make it, so no pattern proves itself. Likely instances count as
seeds in the next turn and may open new patterns. Patterns with enough confidence and enough
different seeds then mark the identifiers that no shape describes.

Everything runs as column expressions, joins and aggregations; texts never leave their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.storage import settled, stored

_LOCAL = "A-Za-z0-9._%+-"
_WORD = "A-Za-z0-9_-"


def _from_start(chars: str) -> str:
    """A match begins where a run of these characters does, or where the last match ended.

    No other start could succeed, and trying them all would take time with the square of the run.
    """
    return rf"(?:\G|(?<![{chars}]))"


@dataclass(frozen=True)
class Kind:
    """``sign`` must occur in the text; ``check`` is a SQL condition on the match ``v`` or its digits ``d``."""

    name: str
    pattern: str
    check: str = "true"
    sign: str = ""


#: In the order in which spans with the same start are listed. Repetitions are possessive: nothing that
#: follows could use what they would give back, and they need no memory for it.
KINDS = (
    Kind("email", _from_start(_LOCAL) + rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", sign="@"),
    Kind("ip", _from_start("0-9") + r"[0-9]++(?:\.[0-9]++){3}", "forall(split(v, '[.]'), p -> coalesce(try_cast(p as decimal(38, 0)) <= 255, false))", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "length(d) between 12 and 19 and luhn_check(d)"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(d) between 9 and 15", "+"),
)
#: Anything else that may identify: a run of letters and digits with at least this many digits.
LIKELY = Kind("id", rf"(?<![{_WORD}])[A-Za-z_-]*+[0-9][{_WORD}]*+", "length(d) >= 6")
#: Of these, the ones that are seeds: keys in hexadecimal. They are reported only where their context is sure.
KEY = "value rlike '^[0-9A-Fa-f]{32,}$' and value rlike '[A-Fa-f]'"
#: Up to three words or signs at the end of what stands before a match, and the white space within.
CONTEXT = r"(?:(?:[\p{L}\p{N}_]++|[^\p{L}\p{N}_\s])\s*+){1,3}$"


@dataclass(frozen=True)
class Bootstrap:
    turns: int = 3
    least_confidence: float = 0.8
    least_seeds: int = 5


SPAN = "struct<start:int,order:int,end:int,kind:string,value:string,context:string>"


def spans_of(text: str, kind: Kind, order: int) -> str:
    """SQL for all places of a kind in a text column, left to right without overlap.

    The text between matches gives their offsets, in code points, and the context before each.
    """
    pattern = kind.pattern.replace("\\", "\\\\")
    found, between = f"regexp_extract_all({text}, '{pattern}', 0)", f"split({text}, '{pattern}', -1)"
    before = CONTEXT.replace("\\", "\\\\")
    context = f"lower(regexp_replace(regexp_extract(right(g, 40), '{before}', 0), '\\\\s+', ' '))"
    step = (
        "(s, m) -> named_struct('at', s.at + char_length(m.g) + char_length(m.v), 'spans', array_append(s.spans, "
        f"named_struct('start', s.at + char_length(m.g), 'order', {order}, 'end', s.at + char_length(m.g) + char_length(m.v),"
        f" 'kind', '{kind.name}', 'value', m.v, 'context', m.c)))"
    )
    zipped = f"zip_with(found, slice(between, 1, size(found)), (v, g) -> named_struct('v', v, 'g', g, 'c', {context}))"
    zipped = zipped.replace("between", between).replace("found", found)
    checked = kind.check.replace("(d)", "(regexp_replace(x.value, '[^0-9]', ''))").replace("(v,", "(x.value,")
    folded = f"aggregate({zipped}, named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>)), {step}, s -> s.spans)"
    some = f"contains({text}, '{kind.sign}') and " if kind.sign else ""
    return f"if({some}{text} rlike '{pattern}', filter({folded}, x -> {checked}), cast(array() as array<{SPAN}>))"


def pattern_confidence(edges: DataFrame, how: Bootstrap) -> DataFrame:
    """Scores the contexts of identifiers: context, confidence, n_seeds.

    ``edges``: context, value, is_seed, each pair once. An instance that is no seed is scored for a
    pattern by its other patterns alone. ``n_seeds`` counts seeds and instances that became likely.
    """
    edges = settled(edges)
    scores = edges.withColumn("score", F.col("is_seed").cast("double"))
    for turn in range(how.turns):
        patterns = settled(scores.groupBy("context").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count_if(F.col("score") >= how.least_confidence).alias("n_seeds")
        ))
        if turn + 1 < how.turns:
            enough = F.when(F.col("n_seeds") >= how.least_seeds, F.least("confidence", F.lit(0.99))).otherwise(0.0)
            votes = edges.where("not is_seed").join(patterns.select("context", F.log(1 - enough).alias("doubt")), "context")
            doubts = votes.groupBy("value").agg(F.sum("doubt").alias("doubts"))
            judged = votes.join(doubts, "value").select("context", "value", "is_seed", (1 - F.exp(F.col("doubts") - F.col("doubt"))).alias("score"))
            scores = edges.where("is_seed").withColumn("score", F.lit(1.0)).unionByName(judged)
    return patterns


def find_personal_data(docs: DataFrame, how: Bootstrap = Bootstrap()) -> DataFrame:
    """Two arrays for each row of ``docs`` (doc_id, text): ``shaped`` and ``learned`` spans.

    A span is struct(start, order, end, kind, value, context): offsets count code points from 0 and
    the end is exclusive. ``shaped`` holds all base kinds; spans of different kinds may overlap.
    ``learned`` holds identifiers found by context that overlap none of these. Null and
    empty texts have none. Missing and repeated ids are fine: every row is answered for itself.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shaped = ", ".join(spans_of("text", kind, i) for i, kind in enumerate(KINDS))
    found = text.select("doc_id", F.expr(f"array_sort(concat({shaped}))").alias("shaped"), F.expr(spans_of("text", LIKELY, len(KINDS))).alias("likely"))
    free = "filter(likely, l -> not exists(shaped, s -> s.start < l.end and l.start < s.end))"
    found = stored(found.withColumn("likely", F.expr(free)).withColumn("row", F.monotonically_increasing_id()), "personal-data")

    each = found.select(F.explode(F.concat("shaped", "likely")).alias("s")).select("s.context", "s.value", "s.order").where("context <> ''")
    edges = each.groupBy("context", "value").agg(F.min("order").alias("order"))
    patterns = pattern_confidence(edges.select("context", "value", F.expr(f"order < {len(KINDS)} or {KEY}").alias("is_seed")), how)
    sure = patterns.where((F.col("confidence") >= how.least_confidence) & (F.col("n_seeds") >= how.least_seeds)).select("context")
    learned = (
        found.select("row", F.explode("likely").alias("s")).withColumn("context", F.col("s.context")).join(sure, "context", "left_semi")
        .groupBy("row").agg(F.sort_array(F.collect_set("s")).alias("learned"))  # of one text
    )
    return found.select("row", "doc_id", "shaped").join(learned, "row", "left").select(
        "doc_id", "shaped", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"))
