"""Find personal data with strict patterns and a boosted-tree judge of looser candidates.

Strict patterns with checks (number ranges, check digits) find email addresses,
ip addresses, card and phone numbers. Generators with looser patterns propose
more spans, which may overlap. Boosted trees score each by its format and the
text around it, and a threshold per kind, calibrated on all candidates, decides
which are taken. Everything runs as Spark expressions on whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import stored

# Strict patterns. Each may begin only where a run of its first characters does, or right
# after the last match: this finds the same leftmost matches in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Generators: an address with its sign spelt out or spaced, and digit groups with other separators.
LOOSE_EMAIL = r"(?:(?<![\w.%+-])|\G)[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++"
LOOSE_NUMBER = r"\(?[0-9](?:[ ().\/-]{0,2}[0-9]){6,18}+(?![0-9])"
LOCAL_NUMBER = r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .\/-]{1,2}[0-9]{3,4}[ .\/-][0-9]{3,4}(?![0-9])"

KINDS = ("email", "ip", "card", "phone")
SAMPLE_CANDIDATES = 5_000  # different ones of each kind that the trees are fitted on
TREES, DEPTH = 12, 3
PRECISION = 0.95  # least share of right spans among candidates above the threshold
CONTEXT = 24  # characters of text looked at before a span

SPAN = "struct<start:int,end:int,text:string,before:string>"


def matches(found: str, between: str) -> Column:
    """Spans (start, end, text, before) from a pattern's matches and the texts between them."""
    empty = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, both: Column) -> Column:
        start = state["at"] + F.length(both["gap"])
        end = start + F.length(both["text"])
        span = F.struct(start.alias("start"), end.alias("end"), both["text"].alias("text"), F.right(both["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda text, gap: F.struct(text.alias("text"), gap.alias("gap")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid_ip(span: Column) -> Column:
    return F.forall(F.split(span["text"], r"\."), lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"))


def _valid_card(span: Column) -> Column:
    digits = _digits(span["text"])
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _valid_phone(span: Column) -> Column:
    return F.length(_digits(span["text"])).between(9, 15)


STRICT: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda span: F.lit(True)),
    "ip": (IP, _valid_ip),
    "card": (CARD, _valid_card),
    "phone": (PHONE, _valid_phone),
}

CUES = r"(?i)(?:tel|phone|call|fax|mobile|cell|card|visa|credit|account|mail|contact|address|host|\bip\b|number)\W*$"


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]", ""))


def features(span: Column) -> list[Column]:
    """Numbers that describe a span's format and what stands before it; none tells whether a strict check holds."""
    text, before = span["text"], span["before"]
    groups = F.split(text, "[^0-9]+")
    numbers = [
        F.length(text),
        _count(text, "0-9"),
        _count(text, "A-Za-z"),
        _count(text, "."),
        _count(text, "()"),
        _count(text, " "),
        _count(text, "/"),
        _count(text, "-"),
        F.array_max(F.transform(groups, F.length)),
        F.size(groups),
        before.rlike(CUES).cast("int"),
        before.rlike(r"[\w$]$").cast("int"),
        before.rlike("[\"'=]\\s*$").cast("int"),
    ]
    return [F.coalesce(n.cast("double"), F.lit(0.0)) for n in numbers]


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as an expression, and the least score per kind; kinds without one take no candidates."""

    trees: list[tuple[float, str]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, numbers: Column) -> Column:
        return sum((weight * tree_expression(text, numbers) for weight, text in self.trees), F.lit(0.0))


_RULE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-0-9.E]+)\)|Predict: ([-0-9.E]+)")


def tree_expression(description: str, numbers: Column) -> Column:
    """A regression tree, as Spark describes it in text, as an expression over its features."""
    steps = list(_RULE.finditer(description))

    def read(at: int) -> tuple[Column, int]:
        if steps[at][5]:
            return F.lit(float(steps[at][5])), at + 1
        below, after = read(at + 1)
        above, end = read(after + 1)
        return F.when(numbers[int(steps[at][2])] <= float(steps[at][4]), below).otherwise(above), end

    return read(0)[0]


def _number_kind(span: Column) -> Column:
    digits = F.length(_digits(span["text"]))
    return F.when(span["text"].rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip").when(digits >= 13, "card").otherwise("phone")


def _located(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Adds a column of spans for each pattern; a step of its own for what is used twice."""
    text = F.col("text")
    rows = rows.withColumns({f"{k}_found": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    none = F.array().cast("array<string>")
    rows = rows.withColumns({f"{k}_between": F.when(F.size(f"{k}_found") > 0, F.split(text, p)).otherwise(none) for k, p in patterns.items()})
    rows = rows.withColumns({k: matches(f"{k}_found", f"{k}_between") for k in patterns})
    return rows.drop(*(f"{k}_{x}" for k in patterns for x in ("found", "between")))


def _disproved(kind: Column, span: Column) -> Column:
    """Whether a candidate can't be what it was proposed as.

    Addresses don't end in a digit or a single letter, or run over the end of a
    sentence. Parts of longer words, amounts, dates, decimals and numbers with two
    slashes are no phone or card numbers.
    """
    text = span["text"]
    address = text.rlike(r"[0-9]$|[^A-Za-z0-9][A-Za-z]$|[A-Za-z0-9]\. [A-Z]")
    number = span["before"].rlike(r"[\w$€£]$") | text.rlike(r"/.*/|^[0-9]+\.[0-9]+$|^(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]")
    return F.when(kind == "email", address).when(kind == "ip", ~_valid_ip(span)).when(kind == "card", number).otherwise(number | ~F.length(_digits(text)).between(7, 15))


def _loosened(kind: str, span: Column) -> list[Column]:
    """Looser ways to write a strict span, as the generators find them."""
    text = span["text"]
    if kind == "email":
        name, host = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
        return [F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), F.concat(name, F.lit("[at]"), F.replace(host, F.lit("."), F.lit("[dot]"))), F.concat(name, F.lit(" @ "), host)]
    if kind == "phone":
        local = F.regexp_replace(text, r"^\+[0-9]{1,3}[ .-]*", "")
        return [local, F.trim(F.regexp_replace(local, "[^0-9]+", " "))]
    return [F.regexp_replace(text, "[ -]", ".")] if kind == "card" else []


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _apart(a: Column, b: Column) -> Column:
    return (a["end"] <= b["start"]) | (b["end"] <= a["start"])


def _candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, `base` spans with their kind, `proposed` spans with kind, features and whether a check disproves them, and `loosened` base spans with kind and features."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = _located(rows, {k: p for k, (p, _) in STRICT.items()} | {"loose_email": LOOSE_EMAIL, "loose_number": LOOSE_NUMBER, "local_number": LOCAL_NUMBER}).drop("text")

    def kind_of(kind: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
        name = kind if callable(kind) else lambda span: F.lit(kind)
        return lambda span: F.struct(name(span).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    def described(kind: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
        name = kind if callable(kind) else lambda span: F.lit(kind)
        return lambda span: F.struct(name(span).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.array(*features(span)).alias("numbers"), F.coalesce(_disproved(name(span), span), F.lit(False)).alias("disproved"))

    def loosened(kind: str) -> Callable[[Column], Column]:
        written = lambda span: [F.struct(text.alias("text"), span["before"].alias("before")) for text in _loosened(kind, span)]
        return lambda span: F.array(*(F.struct(F.lit(kind).alias("kind"), F.array(*features(s)).alias("numbers")) for s in written(span)))

    base = F.concat(*(F.transform(F.filter(k, valid), kind_of(k)) for k, (_, valid) in STRICT.items()))
    # A wrong check digit doesn't show in a number's looks, so the trees couldn't tell.
    numbers = F.filter("loose_number", lambda span: (_number_kind(span) != "card") | _valid_card(span))
    proposed = F.concat(F.transform("loose_email", described("email")), F.transform(numbers, described(_number_kind)), F.transform("local_number", described("phone")))
    loose = F.concat(*(F.flatten(F.transform(F.filter(k, STRICT[k][1]), loosened(k))) for k in ("email", "card", "phone")))
    return rows.select("id", base.alias("base"), proposed.alias("proposed"), loose.alias("loosened"))


def fit_span_judge(docs: DataFrame, sample: int = SAMPLE_CANDIDATES, id_col: str = "doc_id", text_col: str = "text") -> SpanJudge:
    """Fit the trees on about `sample` different candidates of each kind, and the thresholds on all candidates.

    A candidate counts as right if a strict span covers most of it, and as wrong
    if a check disproves it; others don't count. Strict spans written in looser
    forms are right, too. The trees don't see what made the strict pattern match,
    so they learn the look and surroundings of personal data, and find it where
    the strict form is broken.
    The threshold of a kind is the least score above which `PRECISION` of its
    candidates are right; without one, the kind takes no candidates.
    """
    return _fitted(_candidates(docs, id_col, text_col), sample)


def _fitted(candidates: DataFrame, sample: int = SAMPLE_CANDIDATES) -> SpanJudge:
    one = candidates.select("base", F.explode("proposed").alias("c"))
    right = F.exists("base", lambda b: (F.least(b["end"], F.col("c.end")) - F.greatest(b["start"], F.col("c.start"))) * 2 > F.col("c.end") - F.col("c.start"))
    rows = one.select("c.kind", F.when(right, 1.0).when(F.col("c.disproved"), 0.0).alias("label"), "c.numbers").filter("label is not null")
    rows = rows.unionByName(candidates.select(F.explode("loosened").alias("c")).select("c.kind", F.lit(1.0).alias("label"), "c.numbers"))
    # Equal candidates become one row with their number, so many copies of a text don't fill the sample.
    rows = stored(rows.groupBy("kind", "label", "numbers").agg(F.count("*").alias("times")), "span-candidates")
    sizes = {(r.kind, r.label): r["count"] for r in rows.groupBy("kind", "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        return SpanJudge()
    part = F.lit(0.0)
    for kind in KINDS:
        part = F.when(F.col("kind") == kind, sample / max(1, sum(n for (k, _), n in sizes.items() if k == kind))).otherwise(part)
    place = F.pmod(F.xxhash64("kind", "label", "numbers"), F.lit(1 << 20)) / (1 << 20)
    chosen = rows.filter(place < part).select("label", F.log1p("times").alias("weight"), *(F.col("numbers")[i].alias(f"n{i}") for i in range(13)))
    chosen = chosen.coalesce(1).sortWithinPartitions(*chosen.columns)
    assembled = VectorAssembler(inputCols=[f"n{i}" for i in range(13)], outputCol="features")
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(assembled.transform(chosen))
    judge = SpanJudge([(w, t.toDebugString) for w, t in zip(model.treeWeights, model.trees)])
    scored = rows.select("kind", "label", "times", F.round(judge.score(F.col("numbers")), 6).alias("score"))
    scores = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("all")).collect()
    thresholds = {}
    for kind in KINDS:
        right_above = all_above = 0.0
        for r in sorted((r for r in scores if r.kind == kind), key=lambda r: -r.score):
            right_above, all_above = right_above + r.right, all_above + r["all"]
            if right_above >= PRECISION * all_above:
                thresholds[kind] = r.score - 1e-6  # scores are rounded here
    return SpanJudge(judge.trees, thresholds)


def found_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`personal_data` by a judge fitted on the same documents, whose texts are searched only once."""
    candidates = stored(_candidates(docs, id_col, text_col), "located-spans")
    return _judged(candidates, _fitted(candidates))


def personal_data(docs: DataFrame, judge: SpanJudge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, `base` spans by strict patterns, and all `spans`, as (kind, start, end).

    Positions count characters, end exclusive. Spans are ordered by kind as in
    KINDS and then by start. A candidate is taken if its score reaches its
    kind's threshold, no strict span overlaps it, and no better candidate does.
    A null text counts as empty. Ids may be null or repeated.
    """
    return _judged(_candidates(docs, id_col, text_col), judge)


def _judged(rows: DataFrame, judge: SpanJudge) -> DataFrame:
    least = F.lit(float("inf"))
    scored = F.transform("proposed", lambda c: F.struct(judge.score(c["numbers"]).alias("score"), c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))

    def reaches(c: Column) -> Column:
        limit = least
        for kind, threshold in judge.thresholds.items():
            limit = F.when(c["kind"] == kind, threshold).otherwise(limit)
        return (c["score"] >= limit) & F.forall("base", lambda b: _apart(b, c))

    rows = rows.withColumn("fit", F.filter(scored, reaches) if judge.thresholds else F.array().cast("array<struct<score:double,kind:string,start:int,end:int>>"))
    best = F.filter("fit", lambda c: F.forall("fit", lambda o: _apart(o, c) | (F.struct(o["score"], -o["start"], o["end"], o["kind"]) <= F.struct(c["score"], -c["start"], c["end"], c["kind"]))))
    added = F.array_distinct(F.transform(best, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    rows = rows.withColumn("both", F.concat("base", added))
    ordered = F.concat(*(F.array_sort(F.filter("both", _is_kind(kind))) for kind in KINDS))
    return rows.select("id", "base", ordered.alias("spans"))


def described_spans(spans: str | Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets; overlapping spans become one."""
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], kept, mark).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_start, empty, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
