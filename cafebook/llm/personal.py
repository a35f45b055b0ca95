"""Finding and masking personal data.

Strict patterns find e-mail and network addresses, card and phone numbers.
Looser generators propose further spans, which may overlap; boosted trees judge
each by its format and the words before it, and a threshold set on documents
the trees have not seen selects those to mask as well. The trees learn from
the strict finds written in other spellings, and from dates, prices and other
numbers and phrases written in their places.

Everything runs as column expressions, the trees included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import saved
from .batches import read_documents, with_own_columns
from .spans import SPAN, count_kind, spans_text

PART = r"(?:0+(?=[0-9]))?(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


#: By kind: the pattern, what a text with a match contains, and the test that a match must pass.
#: Possessive repeats and the look-behinds keep long runs from being tried again and again;
#: they change no match.
PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "@", lambda m: F.lit(True)),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
           lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]",
             lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(10, 15)),
}
#: Generators of further candidates.
PROPOSALS = {
    "number": (r"[0-9(][0-9() ./-]{5,}[0-9]", "[0-9]"),
    "contact": (r"[A-Za-z0-9._-]{1,64}+ ?[\[(]?(?:@|\bat\b)[\])]? ?[A-Za-z0-9-]{2,64}+(?: ?(?:\.|[\[(]?\bdot\b[\])]?) ?[a-z][a-z0-9-]++)++",
                r"@|\bdot\b"),
}
KINDS = [*PATTERNS, *PROPOSALS]
CONTEXT = 24
#: Made-up numbers and phrases that the generators propose but that are no personal data.
OTHER = {
    "phone": ["2024-05-17", "17.05.2024", "17/05/2024", "2024-05-17 10", "1990-1995", "1990 - 1995", "1.250.000",
              "12 500 000", "1 250 000 000", "1250000", "1250.75", "19.99 - 24.99", "978-3-16-148410-0", "9876543210",
              "1234567890123456", "192.168.17.12", "10.0.0.1"],
    "email": ["look at this. then", "arrived at noon. the", "us at example.com", "at home at last. and", "sold at 12.an"],
}
CANDIDATE = "struct<start:int,end:int,kind:string,features:array<double>>"
#: Documents with candidates that the trees learn from, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Of the candidates above the threshold, this part must be real in unseen documents.
PRECISION = 0.99


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each has elements. Work that takes
    the square of a block's length then stays small for very long arrays."""
    step = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), step - 1), lambda i: F.slice(values, i * step + 1, step))


def place_matches(text: Column, pattern: str, holds: str, row_type: str,
                  make: Callable[[Column, Column, Column, Column], Column],
                  keep: Callable[[Column], Column]) -> Column:
    """An array of make(match, start, end, text before) for the matches of a
    pattern that `keep` accepts. The text's pieces between matches and the
    matches are walked in turn, which gives each one's place in code points."""
    walked = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.expr(f"cast(array() as array<{row_type}>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        found = F.when(x["match"].isNotNull() & keep(x["match"]), F.array_append(
            state["found"], make(x["match"], start, end, x["gap"]).cast(row_type))).otherwise(state["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0)))

    def starts(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(F.lit(0)), lambda at, b: F.array_append(at, F.element_at(at, -1) + length(b)))

    placed = bound(walked, lambda w: bound(in_blocks(w), lambda blocks: bound(starts(blocks), lambda at: F.flatten(
        F.transform(blocks, lambda b, i: F.aggregate(
            b, F.struct(at[i].alias("at"), none.alias("found")), step, lambda s: s["found"]))))))
    return F.when(text.rlike(holds), placed).otherwise(none)


def strict_spans(text: Column) -> Column:
    """Spans (SPAN) of all strict patterns."""
    return F.concat(*[place_matches(
        text, pattern, holds, SPAN, lambda m, start, end, gap, kind=kind: F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")),
        keep) for kind, (pattern, holds, keep) in PATTERNS.items()])


def features(match: Column, gap: Column, kind: str) -> Column:
    """Format and context of a candidate."""
    count = lambda chars: F.length(F.regexp_replace(match, f"[^{chars}]", ""))
    before = F.lower(F.substring(gap, -CONTEXT, CONTEXT))
    hint = lambda words: before.rlike(words).cast("int")
    return F.array(*[c.cast("double") for c in (
        F.lit(list(PROPOSALS).index(kind)), F.length(match), count("0-9"), count(" "), count("."), count(r"\-"),
        count("()"), count("a-zA-Z"), count("@"), F.length(F.regexp_extract(match, "^[0-9]+", 0)),
        F.length(F.regexp_extract(match, "[0-9]+$", 0)), before.rlike(r"[\p{L}0-9]$").cast("int"),
        match.rlike(r"\bdot\b").cast("int"), count(r"\[\]"),
        hint("tel|phone|fax|call|mobil|móvil"), hint("mail|contact|kontakt|write"), hint("card|visa|account|iban|konto"))])


def proposed_spans(text: Column) -> Column:
    """Candidates (CANDIDATE) of all generators."""
    return F.concat(*[place_matches(
        text, pattern, holds, CANDIDATE, lambda m, start, end, gap, kind=kind: F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), features(m, gap, kind).alias("features")),
        lambda m: F.lit(True)) for kind, (pattern, holds) in PROPOSALS.items()])


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def without_overlap(candidates: Column, spans: Column) -> Column:
    """The candidates that no span touches. Each block of candidates is compared
    only with the spans in its reach."""
    def free(block: Column) -> Column:
        first, last = F.array_min(F.transform(block, lambda c: c["start"])), F.array_max(F.transform(block, lambda c: c["end"]))
        reach = bound(F.struct(first.alias("start"), last.alias("end")), lambda r: F.filter(
            spans, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
        return bound(reach, lambda near: F.filter(block, lambda c: ~overlaps(near, c["start"], c["end"])))

    return bound(candidates, lambda all_: F.flatten(F.transform(in_blocks(all_), free)))


def with_spans(docs: DataFrame) -> DataFrame:
    """Add `strict` and `proposed`."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("strict", strict_spans(text)).withColumn("proposed", proposed_spans(text))


def other_spellings(found: Column, kind: Column) -> Column:
    """An e-mail address or phone number as the strict patterns do not find it."""
    user, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    local = F.regexp_replace(found, r"^\+[0-9]{1,3}(?![0-9])[ .-]*", "")
    grouped = lambda by: F.regexp_replace(F.regexp_replace(local, r"^[^0-9]+", ""), "[^0-9]+", by)
    return F.when(kind == "email", F.array(*[
        F.concat(user, F.lit(at), F.replace(domain, F.lit("."), F.lit(dot)))
        for at, dot in ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("@", " dot "))])).otherwise(
        F.array(F.substring(found, 2, 1000), F.concat(F.lit("00"), F.substring(found, 2, 1000)),
                F.regexp_replace(local, r"^\+", ""), grouped("-"), grouped("."), grouped(" ")))


def examples(found: DataFrame) -> DataFrame:
    """Candidates (c) with label 1 for personal data and 0 for others, from the
    strict finds of `found` (text, strict, half)."""
    places = found.select("text", "half", F.explode(F.filter(
        "strict", lambda s: s["kind"].isin(*OTHER))).alias("s"))
    start, kind = F.col("s.start"), F.col("s.kind")
    before = F.col("text").substr(F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    match = F.col("text").substr(start + 1, F.col("s.end") - start)
    labelled = lambda texts, label: F.transform(texts, lambda t: F.struct(t.alias("text"), F.lit(label).alias("label")))
    others = F.when(kind == "email", F.array(*map(F.lit, OTHER["email"]))).otherwise(
        F.array(*map(F.lit, OTHER["phone"])))
    written = places.select("half", before.alias("before"), F.explode(F.concat(
        labelled(other_spellings(match, kind), 1.0), labelled(others, 0.0))).alias("x"))
    # The end makes every generator look at the text and is in no candidate.
    text = F.concat("before", "x.text", F.lit(" | @"))
    return written.select("half", "before", "x.label", F.explode(proposed_spans(text)).alias("c")).where(
        F.col("c.end") > F.length("before")).select("half", "label", "c")


class CandidateJudge:
    """Boosted trees over candidate features and the score from which a
    candidate is masked; without enough examples, no candidate is."""

    def __init__(self, docs: DataFrame) -> None:
        self.trees, self.threshold = [], float("inf")
        doc = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
        numbered = docs.where(F.col("text").rlike("[0-9]{2}|@"))
        part = TRAINING_DOCUMENTS / max(numbered.count(), 1)
        found = numbered.where(doc < part).select("doc_id", "text").withColumn("strict", strict_spans(F.col("text")))
        rows = saved(examples(found.select("text", "strict", (doc * (1 << 20) % 2).alias("half"))).select(
            array_to_vector("c.features").alias("features"), F.col("c.features").alias("values"), "half", "label"),
            "candidates")
        kinds = {tuple(r) for r in rows.select("half", "label").distinct().collect()}
        if len(kinds) < 4:
            return
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(rows.where("half = 0"))
        self.trees = [(w, self._read(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode")))
                      for w, t in zip(model.treeWeights, model.trees)]
        scored = rows.where("half = 1").groupBy(F.round(self.score(F.col("values")), 2).alias("score")).agg(
            F.sum("label"), F.count("*")).orderBy(F.desc("score")).collect()
        real = everything = 0
        for score, labels, n in scored:
            real, everything = real + labels, everything + n
            if real >= PRECISION * everything:
                self.threshold = score - 0.005

    def _read(self, node) -> tuple | float:
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), self._read(node.leftChild()), self._read(node.rightChild())

    def score(self, values: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, most, low, high = node
            return F.when(values[feature] <= most, walk(low)).otherwise(walk(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * walk(tree)
        return total

    def accepted(self, proposed: Column, strict: Column) -> Column:
        """The candidates to mask that no strict span touches, as SPAN."""
        if not self.trees or self.threshold == float("inf"):
            return F.expr(f"cast(array() as array<{SPAN}>)")
        chosen = without_overlap(F.filter(proposed, lambda c: self.score(c["features"]) >= self.threshold), strict)
        return F.transform(chosen, lambda c: F.struct(
            c["start"].alias("start"), F.when(c["kind"] == "number", KINDS.index("number")).otherwise(
                KINDS.index("contact")).alias("rank"), c["kind"].alias("kind"), c["end"].alias("end")))


def find_personal_data(docs: DataFrame, judge: CandidateJudge) -> DataFrame:
    """Add strict, the spans of the strict patterns, and spans, these and the
    accepted candidates. A null text counts as empty; columns of the same names
    are replaced."""
    found = with_spans(docs.drop("strict", "spans", "proposed"))
    return found.withColumn("spans", F.concat("strict", judge.accepted(F.col("proposed"), F.col("strict")))).drop("proposed")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans, the later ones extend the first."""
    def ends(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(F.lit(0)), lambda at, b: F.array_append(at, F.greatest(
            F.element_at(at, -1), F.array_max(F.transform(b, lambda x: x["end"])))))

    def masked_part(block: Column, first: Column, last: Column) -> Column:
        def step(part: Column) -> Callable[[Column, Column], Column]:
            def add(s: Column, x: Column) -> Column:
                gap = F.substring(part, s["at"] - first + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
                tag = F.when(x["start"] < s["at"], "").otherwise(F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))
                return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["done"], gap, tag).alias("done"))
            return add

        return bound(F.substring(text, first + 1, last - first), lambda part: F.aggregate(
            block, F.struct(first.alias("at"), F.lit("").alias("done")), step(part), lambda s: s["done"]))

    masked = bound(F.array_sort(spans), lambda found: bound(in_blocks(found), lambda blocks: bound(
        ends(blocks), lambda at: F.concat(
            F.array_join(F.transform(blocks, lambda b, i: masked_part(b, at[i], at[i + 1])), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text))))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame, judge: CandidateJudge) -> DataFrame:
    """The documents with personal data in `text` masked; n_chars, where there is such a
    column, follows the text."""
    counted = "n_chars" in docs.columns

    def change(rows: DataFrame) -> DataFrame:
        found = find_personal_data(rows, judge)
        changed = found.withColumn("text", mask(F.col("text"), F.col("spans")))
        return changed if not counted else changed.withColumn("n_chars", F.when(
            F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))

    return with_own_columns(docs, change, ["text", "n_chars"] if counted else ["text"])


def personal_data_table(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = read_documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, CandidateJudge(docs))
    return found.select("doc_id", *[count_kind(F.col("strict"), k).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
