"""Find secrets in texts with an inverted index of trigrams.

Each rule's regular expression tells which trigrams a matching text must hold,
as alternatives of sets.  The index lists, for each of these trigrams, the
texts that hold it; intersecting the lists leaves the texts in which a rule is
tried.  A rule without such trigrams is tried on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import beside_any_columns, same, sized, stored
from recordflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``regex`` whose ``group`` has ``least`` characters or more.

    Expressions must mean the same in Java and Python and must not look around.
    """

    kind: str
    regex: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", group=2, least=12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=18)
HEX = Rule("hex", r"[0-9a-f]{16,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY)

_GAP = "\0"
_MOST_FORMS = 64


def _forms(parsed: regex_parser.SubPattern) -> set[str]:
    """Lower-case outlines of what an expression matches; a gap stands for any text."""
    forms = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            here = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            here = _forms(value[-1])
        elif kind is op.BRANCH:
            here = set().union(*map(_forms, value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            here = {"", *_forms(value[2])}
        elif kind is op.MAX_REPEAT and value[0]:
            here = {f + _GAP for f in _forms(value[2])}
        else:
            here = {_GAP}
        forms = {a + b for a, b in product(forms, here)}
        if len(forms) > _MOST_FORMS:
            forms = {_GAP}
    return forms


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Sets of trigrams of which a matching text, in lower case, holds at least one in full.

    None if some match needs no trigram.
    """
    found = {frozenset(run[i:i + 3] for run in form.split(_GAP) for i in range(len(run) - 2))
             for form in _forms(regex_parser.parse(regex))}
    if frozenset() in found:
        return None
    return sorted((x for x in found if not any(y < x for y in found)), key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc, text_hash) of the given trigrams in rows of (doc, text_hash, text)."""
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t))
                                     for t in trigrams]))
    return (texts.select("doc", "text_hash", F.lower("text").alias("folded"))
            .select(F.explode(held).alias("trigram"), "doc", "text_hash"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc, text_hash, kinds): the rules whose trigram query each text satisfies."""
    terms = [(kind, i, len(one), t) for kind, query in queries.items()
             for i, one in enumerate(query) for t in one]
    asked = F.broadcast(index.sparkSession.createDataFrame(
        terms, "kind string, choice int, needed int, trigram string"))
    return (index.distinct().join(asked, "trigram").groupBy("doc", "text_hash", "kind", "choice", "needed")
            .agg(F.count(F.lit(1)).alias("held")).filter("held = needed")
            .groupBy("doc", "text_hash").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule) -> Column:
    """(start, end) of a rule's matches in code points, leftmost first, without overlaps.

    Positions are running sums of the lengths between and of the matches, taken
    in chunks so that many matches take time in proportion.
    """
    regex = F.lit(rule.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    steps = F.zip_with(F.split(text, rule.regex, -1), found, lambda gap, match: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("size"),
        (F.length(F.regexp_extract(match, rule.regex, rule.group)) >= rule.least).alias("kept")))
    steps = F.slice(steps, F.lit(1), F.size(found))
    pair, chunk = "array<struct<start:bigint,end:bigint>>", 256

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(step["kept"], F.concat(state["spans"], here))
                        .otherwise(state["spans"]).alias("spans"))

    def start_state(kind: str) -> Column:
        return F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("spans"))

    def shifted(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + part["at"]).alias("at"),
                        F.concat(state["spans"], F.array(moved)).alias("spans"))

    parts = F.transform(
        F.sequence(F.lit(1), F.size(steps), F.lit(chunk)),
        lambda i: F.aggregate(F.slice(steps, i, F.lit(chunk)), start_state(pair), add))
    all_spans = F.flatten(F.aggregate(parts, start_state(f"array<{pair}>"), shifted)["spans"])
    return F.when(text.rlike(rule.regex), all_spans).otherwise(F.array().cast(pair))


@beside_any_columns
def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: (start, rank, kind, end) of every match, by start and rule.

    Null texts are empty.  Repeated rows and null keys are searched like others.
    A column of that name is replaced.
    """
    docs = docs.drop("secrets")
    body = F.coalesce(docs[text], F.lit(""))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.regex)) is not None}
    terms = sorted({t for query in queries.values() for one in query for t in one})
    texts = docs.select(docs[key].alias("doc"), F.xxhash64(body).alias("text_hash"),
                        body.alias("text"))
    index = stored(trigram_index(texts, terms), "secret-trigrams")
    tried = stored(candidates(index, queries).withColumnsRenamed(
        {"doc": "_doc", "text_hash": "_text_hash", "kinds": "_kinds"}), "secret-candidates")
    rows = docs.withColumn("_hash", F.xxhash64(body))
    joined = rows.join(sized(tried, 64), same(rows, tried, [(key, "_doc"), ("_hash", "_text_hash")]),
                       "left")
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")

    def matches(rank: int, rule: Rule) -> Column:
        spans = F.transform(_spans(F.coalesce(F.col(text), F.lit("")), rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
            s["end"].alias("end")))
        if rule.kind not in queries:
            return spans
        return F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(empty)

    found = F.array_sort(F.concat(*[matches(i, r) for i, r in enumerate(rules)]))
    return joined.select(*[rows[c] for c in docs.columns], found.alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all positions."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")

    def count(rule: Rule) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == rule.kind)).cast("long")

    base = F.filter(secrets, lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(secrets).alias("spans"))
