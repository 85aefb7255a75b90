"""Personal data in documents, and the terms beside it that would still give it away.

Patterns find e-mail and IP addresses, card and phone numbers. What is found is a
protected entity. A term beside it discloses it as far as knowing the term raises the
entity's probability: pointwise mutual information over the information content of the entity, both
estimated from co-occurrence in the whole corpus. Most personal data stands in one document
only, so counts are smoothed rather than cut off. Terms over one threshold are generalised,
those over a higher one removed, wherever they stand in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.llm.storage import stored

#: Patterns by kind, in the order of reports. They match what the plain greedy patterns match, but never backtrack
#: over long runs: a search resumes only after a match or at the start of a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A term is beside an entity if it stands within this many characters of it in some place. Any rare word of a long text
#: shares a document with the entity by chance, and looks as telling as a name does; few do so this near.
REACH = 60
#: Terms are words of any length, compared in lower case.
_TERM, _BETWEEN = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]+"
#: Appending to an array copies it, so matches are gathered in blocks of this many.
_BLOCK = 128
_SPAN = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """``start, end, value`` of all matches whose value is ``wanted``, in code points, ``end`` exclusive."""
    nothing = F.array().cast(_SPAN)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        more = F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))))
        return F.struct(end.alias("at"), F.when(wanted(pair["value"]), more).otherwise(state["found"]).alias("found"))

    def placed(pairs: Column) -> Column:
        def add_block(state: Column, block: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), nothing.alias("found"))
            new = F.aggregate(F.slice(pairs, block * _BLOCK + 1, _BLOCK), begin, add)
            return _once(new, lambda n: F.struct(n["at"].alias("at"), F.concat(state["found"], F.array(n["found"])).alias("found")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _BLOCK).cast("int"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))
        return F.flatten(F.aggregate(blocks, begin, add_block, lambda s: s["found"]))

    def found(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(values, gaps, lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.when(F.size(values) > 0, _once(pairs, placed)).otherwise(nothing)

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def _luhn(digits: Column) -> Column:
    """True if the check digit fits."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """``kind, start, end, value`` of all personal data in each whole text, by kind and place; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str, pattern: str) -> Column:
        found = F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"]))
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"])).cast(SPANS)

    each = {kind: of(kind, pattern) for kind, pattern in PATTERNS.items()}
    each["email"] = F.when(F.contains(text, F.lit("@")), each["email"]).otherwise(F.array().cast(SPANS))
    return F.concat(*each.values())


def _terms(text: Column | str) -> Column:
    """The distinct terms of each whole text."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, _BETWEEN), F.lower)), "")


def _beside(text: Column, entity: Column) -> Column:
    """The distinct terms near one entity; words cut by the edge don't count."""
    start = F.greatest(entity["start"] - REACH, F.lit(0))
    left = F.substring(text, start + 1, entity["start"] - start)
    whole = F.when(start > 0, F.regexp_replace(left, r"^[\p{L}\p{N}]+", "")).otherwise(left)
    right = F.substring(text, entity["end"] + 1, F.lit(REACH + 1))
    kept = F.when(F.length(right) > REACH, F.regexp_replace(right, r"[\p{L}\p{N}]+$", "")).otherwise(right)
    return _terms(F.concat(whole, F.lit(" "), kept))


def disclosing_terms(found: DataFrame, documents: DataFrame, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """``row, disclosing, removed``: the terms that disclose an entity of their document, and those of them to remove.

    ``found`` has ``row, near`` from `personal_data`. Counts are documents of the whole corpus. The
    probability of an entity given a term is taken as if one more document had the term without the
    entity, so what was seen once tells less than what was seen often.
    """
    near = found.select("row", F.inline("near"))
    alone = near.select("row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    near = near.select("row", "entity", F.explode("terms").alias("term")).distinct()
    joint = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"))
    with_term = documents.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    total = F.lit(float(max(found.count(), 1)))
    content = F.log2(total / F.col("with_entity"))
    mutual = F.log2(total * F.col("both") / (F.col("with_entity") * (F.col("with_term") + 1)))
    told = joint.join(alone, "entity").join(with_term, "term").withColumn("told", F.when(content > 0, mutual / content).otherwise(0.0)).where(F.col("told") >= generalise)
    most = near.join(told.select("entity", "term", "told"), ["entity", "term"]).groupBy("row", "term").agg(F.max("told").alias("told"))
    return most.groupBy("row").agg(F.collect_list("term").alias("disclosing"), F.collect_list(F.when(F.col("told") >= remove, F.col("term"))).alias("removed"))


def _with_entities(documents: DataFrame) -> DataFrame:
    """``row, doc_id, entities`` of every document, stored; where there are any, also the terms ``near`` them and the whole ``document``."""
    found = documents.select("doc_id", "text", F.struct(*documents.columns).alias("document"), entities(F.col("text")).alias("entities"))
    near = F.transform("entities", lambda e: F.struct(F.concat_ws(":", e["kind"], e["value"]).alias("entity"), _beside(F.col("text"), e).alias("terms")))
    private = lambda column: F.when(F.size("entities") > 0, column)
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "entities", private(near).alias("near"), private(F.col("document")).alias("document"))
    return stored(found, "personal-data")


def _term_places(text: Column) -> Column:
    """Every place of the terms ``disclosing`` in a text with ``entities``."""
    places = matches(text, _TERM, lambda value: F.array_contains("disclosing", F.lower(value)))
    clear = F.filter(places, lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    kind = lambda t: F.when(F.array_contains("removed", F.lower(t["value"])), "removed").otherwise("term")
    terms = F.transform(clear, lambda t: F.struct(kind(t).alias("kind"), t["start"], t["end"], t["value"])).cast(SPANS)
    return F.when(F.col("disclosing").isNotNull(), F.sort_array(terms)).otherwise(F.array().cast(SPANS))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, entities, terms`` of every document: personal data, and every place of the terms that disclose it.

    Terms have kind ``term``, or ``removed`` where generalising them is not enough. Places that overlap an
    entity are left to it. A document without personal data has no terms either.
    """
    found = _with_entities(documents)
    terms = _term_places(F.col("document.text")).alias("terms")
    return found.join(disclosing_terms(found, documents), "row", "left").select("doc_id", "entities", terms)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data, and what discloses it, replaced in ``text``.

    Only documents that hold personal data are shuffled; all others pass as they are.
    """
    found = _with_entities(documents)
    private = found.where("document IS NOT NULL").join(disclosing_terms(found, documents), "row", "left")
    spans = F.concat("entities", _term_places(F.col("document.text")))
    changed = private.select("document", spans.alias("personal spans")).select("document.*", "personal spans")
    changed = changed.withColumn("text", sanitised(F.col("text"), F.col("personal spans"))).select(documents.columns)
    return changed.unionByName(documents.where(F.size(entities(F.col("text"))) == 0))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; removed terms go without a trace. Spans that overlap an earlier one go with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        new = F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), label)
        apart = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(ordered, begin, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
