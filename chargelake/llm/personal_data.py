"""Personal data in texts: rules for known formats, boosted trees for the rest.

Everything on the way from text to spans is built from Spark SQL functions:

* **Rules** find e-mail addresses, IPv4 addresses, card numbers and international
  phone numbers. What they accept is always reported.
* **Generators** propose further spans generously in what the rules leave over:
  obfuscated addresses and any longer group of digits.
* **Gradient-boosted trees** judge each proposal by its format and its context.
  What is personal they learn from the rules' spans in all documents, rewritten
  in place into forms that no rule accepts: phone numbers without ``+``, addresses
  with ``@`` and dots spelled out. A threshold calibrated on a held-back share of
  the documents to a stated precision selects the spans that are added.

The fitted trees become one SQL expression, so finding, judging and redacting is a
single projection: texts are neither shuffled nor written.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
PROPOSED = "other"
#: Characters that stand in for others while matching; they take part in no pattern.
CUT, JOINT = "\u0001", "\u0002"
SPANS = "array<struct<start:int,end:int,value:string>>"
LOCAL = f"A-Za-z0-9._%+{JOINT}-"
CONTEXT = r"(?i)(mail|e-mail|phone|tel|call|fax|mobile|contact|card|account|iban|ssn|address)\W*$"

#: How ``@`` and the dots of a host are spelled out.
SPELLED = ((" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."))
#: Fitted on besides the documents, so that small tables have examples of both classes.
EXAMPLES = (
    "Call +1 (201) 555-0123 or write to jane.doe@example.org.",
    "Tel. +49 30 5550 1234, mail: info@mail.example.com",
    "On 2024-05-17 12:30 order 20240517001 had 1 000 000 rows of 3.14159265 each.",
    "Since 2023-11-02 09:15 file 81234567 holds 2 500 000 lines, 2.71828182 on average.",
)


#: A block of text, ended where no pattern can match across: after a character that none
#: holds, between two words of letters, or before the ``+`` of another number.
BLOCK = r"(?s).{4096,}?(?:[^A-Za-z0-9._%+@ ()\[\]-]|(?<=[A-Za-z]) (?=[A-Za-z])| (?=\+))|.+"


def _blocks(text: Column) -> Column:
    """The text in blocks, so that the work on a long text grows with its length only."""
    return F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0))


def _spans(text: Column, pattern: str) -> Column:
    """Start, end and text of every non-overlapping match, leftmost first.

    Matches are cut out of the text and the lengths of the parts give their
    places, in characters.
    """
    parts = F.split(F.regexp_replace(text, pattern, f"{CUT}$0{CUT}"), CUT)
    empty = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    return F.aggregate(parts, empty, step, lambda state: state["found"])


def _when(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def rule_spans(text: Column) -> dict[str, Column]:
    """Accepted spans of each kind. A match that fails its check is dropped, not retried.

    Patterns begin at the start of a run of characters or where the last match
    ended, and never step back, so long runs cost no more than their length.
    """
    dotted = F.regexp_replace(text, r"\.(?<=[A-Za-z0-9-]\.)(?=[A-Za-z0-9-])", JOINT)
    email = _spans(dotted, rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++{JOINT}[A-Za-z0-9{JOINT}-]++")
    ip = _spans(text, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
    joined = F.regexp_replace(text, "[ -](?<=[0-9][ -])(?=[0-9])", JOINT)
    card = _spans(joined, rf"(?:\G|(?<![0-9{JOINT}]))[0-9][0-9{JOINT}]{{11,}}+")
    phone = _spans(text, r"\+[0-9][ ().0-9-]+[0-9]")
    octet = lambda part: F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.when(part.rlike("^0+$"), 0), F.lit(256)) <= 255
    return {
        "email": _when(text.contains("@"), email),
        "ip": F.filter(_when(text.rlike(r"[0-9]\.[0-9]"), ip), lambda s: F.forall(F.split(s["value"], r"\."), octet)),
        "card": F.filter(_when(text.rlike("[0-9]{2}|[0-9][ -][0-9]"), card), lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(_when(text.contains("+"), phone), lambda s: F.length(_digits(s["value"])).between(9, 15)),
    }


def proposed_spans(text: Column) -> Column:
    """Spans that may be personal data."""
    at, dot = r" ?[(\[](?:at|AT)[)\]] ?", r"(?: ?[(\[](?:dot|DOT)[)\]] ?|\.)"
    hidden = _spans(text, rf"[A-Za-z0-9._%+-]{{1,64}}{at}[A-Za-z0-9-]{{1,63}}(?:{dot}[A-Za-z0-9-]{{1,24}}){{1,4}}")
    number = _spans(text, r"(?:\+|\()?(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,24}(?![0-9])")
    return F.concat(_when(text.rlike(r"(?i)[(\[]at[)\]]"), hidden), _when(text.rlike("[0-9]"), number))


def _left_over(text: Column, spans: Column) -> Column:
    """The text with the spans blanked out, all places unchanged."""
    size = lambda s: s["end"] - s["start"]
    return F.aggregate(spans, text, lambda rest, s: F.overlay(rest, F.repeat(F.lit(JOINT), size(s)), s["start"] + 1, size(s)))


def _other_forms(kind: Column, value: Column) -> Column:
    """An address or phone number as it is written where the rules miss it.

    A phone number also stays as it is: next to other digits its rule drops it.
    """
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    spelled = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in SPELLED]
    plain = F.ltrim(value, F.lit("+"))
    national = F.regexp_replace(plain, r"^[0-9]{1,3}[ .-]+(?=[(0-9])", "")
    groups = F.filter(F.split(national, "[^0-9]+"), lambda g: g != "")
    numbers = [value, plain, F.concat(F.lit("00"), plain), national, *(F.array_join(groups, joint) for joint in ("-", " ", ".", ""))]
    return F.when(kind == "email", F.array(*spelled)).when(kind == "phone", F.array_distinct(F.array(*numbers)))


def _shape(value: Column) -> Column:
    """The value without its letters and digits; null for a single group of digits."""
    words = F.regexp_replace(value, "[A-Za-z0-9._%+-]*[A-Za-z][A-Za-z0-9._%+-]*", "a")
    return F.when(value.rlike("[^0-9]"), F.regexp_replace(words, "[0-9]", "9"))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a proposal, as numbers."""
    value = span["value"]
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    numbers = [
        F.length(value),
        F.length(_digits(value)),
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        F.size(groups),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        F.coalesce(F.length(F.get(groups, 0)), F.lit(0)),
        F.length(F.regexp_replace(value, "[^.]", "")),
        F.length(F.regexp_replace(value, "[^ ]", "")),
        F.length(F.regexp_replace(value, "[^()]", "")),
        value.startswith("+").cast("int"),
        before.rlike(CONTEXT).cast("int"),
        before.rlike("[A-Za-z0-9]$").cast("int"),
        F.substring(text, span["end"] + 1, F.lit(1)).rlike("[A-Za-z0-9]").cast("int"),
    ]
    return F.array(*(F.coalesce(n, F.lit(0)).cast("double") for n in numbers))


def _tree(node, features: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left = features[split.featureIndex()] <= float(split.threshold())
    return F.when(left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _plain(text: Column) -> Column:
    """The text with the stand-in characters replaced, so that they can be told apart."""
    return F.translate(F.coalesce(text, F.lit("")), CUT + JOINT, "\u0003\u0003")


class SpanJudge:
    """Boosted trees with the margin from which a proposal counts as personal data."""

    def __init__(self, trees: list, weights: list[float], margin: float):
        self.trees, self.weights, self.margin = trees, weights, margin

    def accepts(self, features: Column) -> Column:
        total = sum((_tree(t, features) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))
        return total >= self.margin


def train(docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id", text_col: str = "text") -> SpanJudge | None:
    """Fit the trees on the proposals in all documents.

    Rewritten spans of the rules are personal data, proposals that the rules leave
    over are not. As those can be personal data too, the ones shaped like a rewritten
    span are left out, except for single groups of digits. A third of the documents, chosen
    by a hash of their id, is held back for calibration, where all forms of a span count as
    one. Equal proposals are counted first, so the trees see each only once, with its weight. Returns None when no threshold reaches ``precision``; then
    only the rules apply.
    """
    order = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    texts = docs.select(_plain(F.col(text_col)).alias("text"), (order % 3 == 0).alias("held"))
    examples = F.array(*(F.struct(F.lit(t).alias("text"), F.lit(i % 2 == 1).alias("held")) for i, t in enumerate(EXAMPLES)))
    texts = texts.select(F.explode(_blocks(F.col("text"))).alias("text"), "held")
    texts = texts.unionByName(docs.sparkSession.range(1).select(F.inline(examples)))
    text = F.col("text")
    tagged = lambda kind: lambda s: F.struct(s["start"], s["end"], F.translate(s["value"], JOINT, ".").alias("value"), F.lit(kind).alias("kind"))
    known = F.concat(*(F.transform(spans, tagged(kind)) for kind, spans in rule_spans(text).items()))
    found = stored(texts.select("held", "text", known.alias("known")), "span-texts")

    def proposals(rows: DataFrame, label: int) -> DataFrame:
        row = lambda s: F.struct(_features(text, s).alias("f"), _shape(s["value"]).alias("shape"), s["start"], s["end"])
        return rows.withColumn("row", F.explode(F.transform(proposed_spans(text), row))).select("*", "row.*", F.lit(label).alias("label"))

    left = found.select("held", _left_over(text, F.col("known")).alias("text"), F.lit(1.0).alias("weight"))
    span = found.select("held", "text", F.explode("known").alias("s")).withColumn("forms", _other_forms(F.col("s.kind"), F.col("s.value")))
    before = F.substring(text, F.greatest(F.col("s.start") - 39, F.lit(1)), F.least(F.col("s.start"), F.lit(40)))
    after = F.substring(text, F.col("s.end") + 1, F.lit(40))
    forms = span.select("held", before.alias("before"), after.alias("after"), (1 / F.size("forms")).alias("weight"), F.explode("forms").alias("form"))
    forms = forms.select("held", "weight", F.length("before").alias("from"), F.length("form").alias("size"), F.concat("before", "form", "after").alias("text"))
    columns = ["held", "weight", "label", "shape", "f"]
    made = proposals(forms, 1).where("start = from and end = from + size").select(columns)
    rows = stored(made.unionByName(proposals(left, 0).select(columns)), "span-proposals")
    unclear = rows.where("label = 1").select("shape").distinct()
    rows = rows.where("label = 1").unionByName(rows.where("label = 0").join(unclear, "shape", "left_anti").select(columns))
    rows = rows.groupBy("held", "label", "f").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).cast("double").alias("rows"))
    rows = rows.select("held", "weight", "rows", "label", array_to_vector("f").alias("features"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="rows").fit(rows.where("not held"))
    judged = model.transform(rows.where("held")).select("weight", "label", F.round(vector_to_array("rawPrediction")[1], 2).alias("margin"))
    levels = judged.groupBy("margin").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("good")).orderBy(F.desc("margin")).collect()
    margin = None
    n = good = 0
    for level in levels:
        n, good = n + level.n, good + level.good
        if good >= precision * n:
            margin = level.margin
    if margin is None:
        return None
    # rawPrediction is twice the weighted sum of the trees.
    return SpanJudge([t._call_java("rootNode") for t in model.trees], list(model.treeWeights), (margin - 0.005) / 2)


def _block_spans(text: Column, judge: SpanJudge | None) -> Column:
    """All spans of one block, in order: ``start``, ``rank``, ``end`` and ``kind``."""
    name = lambda kind, rank: lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"))
    known = F.concat(*(F.transform(spans, name(kind, rank)) for rank, (kind, spans) in enumerate(rule_spans(text).items())))
    if judge is None:
        return F.array_sort(known)

    def added(spans: Column) -> Column:
        accepted = lambda rest: lambda s: F.exists(F.array(_features(rest, s)), judge.accepts)
        chosen = F.transform(F.array(_left_over(text, spans)), lambda rest: F.filter(proposed_spans(rest), accepted(rest)))[0]
        return F.array_sort(F.concat(spans, F.array_distinct(F.transform(chosen, name(PROPOSED, len(KINDS))))))

    # One-element arrays make the rules and other steps run once for all of their uses.
    return F.transform(F.array(known), added)[0]


def find_spans(docs: DataFrame, judge: SpanJudge | None, text_col: str = "text", to: str = "spans") -> DataFrame:
    """``docs`` with an array of ``start``, ``rank``, ``end``, ``kind`` in column ``to``, in that order."""
    blocks = F.transform(_blocks(_plain(F.col(text_col))), lambda b: F.struct(F.length(b).alias("size"), _block_spans(b, judge).alias("spans")))
    moved = lambda at: lambda s: F.struct((s["start"] + at).alias("start"), s["rank"], (s["end"] + at).alias("end"), s["kind"])
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,rank:int,end:int,kind:string>>>").alias("found"))

    def step(state: Column, block: Column) -> Column:
        found = F.concat(state["found"], F.array(F.transform(block["spans"], moved(state["at"]))))
        return F.struct((state["at"] + block["size"]).alias("at"), F.when(F.size(block["spans"]) > 0, found).otherwise(state["found"]).alias("found"))

    return docs.withColumn(to, F.aggregate(blocks, empty, step, lambda state: F.flatten(state["found"])))


def redact(docs: DataFrame, judge: SpanJudge | None, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of its text replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first. Null texts stay null, and
    texts without spans stay as they are.
    """
    empty = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        own = F.struct(s["start"], s["end"], s["kind"])
        longer = F.struct(last["start"], F.greatest(last["end"], s["end"]).alias("end"), last["kind"])
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(F.size(done) == 0, F.array(own)).when(s["start"] < last["end"], joined).otherwise(F.concat(done, F.array(own)))

    def rebuilt(text: Column) -> Column:
        def part(spans: Column) -> Column:
            def replaced(s: Column, i: Column) -> Column:
                since = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
                return F.concat(F.substring(text, since + 1, s["start"] - since), F.lit("["), F.upper(s["kind"]), F.lit("]"))

            rest = F.substring(text, F.get(spans, F.size(spans) - 1)["end"] + 1, F.length(text))
            return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, replaced), ""), rest))

        return F.transform(F.array(F.aggregate(_block_spans(_plain(text), judge), empty, merge)), part)[0]

    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text == "", text).otherwise(F.array_join(F.transform(_blocks(text), rebuilt), "")))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: the number of spans of each rule and where all spans lie.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of the rules' spans) and ``spans`` (all spans), both
    from ``kind:start:end`` entries in characters, end exclusive, joined by commas.
    Null texts count as empty and have no spans. Repeated rows come back as often
    as they occur, a null id stays null, an empty table gives an empty result, and
    other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = find_spans(rows, train(rows)).select("doc_id", "spans")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = written(F.filter("spans", lambda s: s["kind"] != PROPOSED))
    return found.select("doc_id", *map(number, KINDS), F.sha2(base, 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
