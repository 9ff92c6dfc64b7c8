"""Personal data in texts, and the terms that would give it away once it is masked.

Addresses, numbers and the like are found by pattern. Each different value is a protected
entity. A term that keeps turning up in an entity's texts can reveal it even where the value
itself is masked: with IC(e) = -log2 p(e), the information in the entity, and PMI(e; t), how
much of it the term t discloses, IC(e) - PMI(e; t) = -log2 p(e | t) bits stay hidden. Terms
that leave almost nothing hidden are removed, and those that leave little are generalised to
a placeholder. p(e | t) is estimated from all texts, smoothed so that a term seen once or twice
is judged too, but with less certainty than one that always comes with the entity. Words that are
written with a capital may be names, and little evidence is enough for them.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.joins import join_few
from feedmart.session import ensure_checkpoint_dir

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_DOMAIN = rf"{_LABEL}++(?:\.{_LABEL}++)++"
_ADDRESS = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_NUMBER = r"\+[0-9][\x20().0-9-]+[0-9]"
# For each kind, what lies before the next match (taken in one go, so that a text of any
# length is read once) and the match. Possessive quantifiers never step back.
PATTERNS = {
    "email": rf"\G((?:[^A-Za-z0-9._%+-]++|{_LOCAL}++(?!@{_DOMAIN}))*+)({_LOCAL}++@{_DOMAIN})",
    "ip": rf"\G((?:[^0-9]++|[0-9]++(?!\.[0-9]++\.[0-9]++\.[0-9]))*+)({_ADDRESS})",
    "card": r"\G((?:[^0-9]++|[0-9](?![\x20-]?[0-9]))*+)([0-9](?:[\x20-]?[0-9])++)",
    "phone": rf"\G((?:[^+]++|\+(?![0-9][\x20().0-9-]+[0-9]))*+)({_NUMBER})",
}
KINDS = [*PATTERNS, "term"]
# Words of any length, with their combining marks.
_WORD = r"\G([^\p{L}\p{M}]*+)([\p{L}\p{M}]++)"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Texts assumed to hold a term without the entity, besides those counted. With one, a name seen
# a single time leaves one bit hidden, and each further text with the entity leaves less. Other
# words must stand in three texts or more, always with the entity, to leave as little.
UNSEEN_TEXTS, UNSEEN_TEXTS_OF_WORDS = 1, 3
REMOVE_BITS = 0.2
GENERALISE_BITS = 1.0

_SPAN = "struct<start:int,end:int,value:string>"
# Long lists are worked through in stretches of this many, long texts in blocks of so many
# characters, because adding to a list or cutting a text takes as long as it is.
_STRETCH, _BLOCK = 128, 4_096


def _matches(text: str, pattern: str) -> Column:
    """Matches of one of the patterns above in a column, with their places in code points.

    Places are counted within each stretch of matches first, and each stretch is then moved to
    where it begins.
    """
    literal = "'" + pattern.replace("\\", "\\\\") + "'"
    found = f"arrays_zip(regexp_extract_all({text}, {literal}, 1), regexp_extract_all({text}, {literal}, 2))"
    stretch = f"""
        aggregate(
            slice(found, i + 1, {_STRETCH}),
            cast(named_struct('at', 0, 'spans', array()) as struct<at:int,spans:array<{_SPAN}>>),
            (so_far, next) -> named_struct(
                'at', so_far.at + length(next['0']) + length(next['1']),
                'spans', concat(so_far.spans, array(named_struct(
                    'start', so_far.at + length(next['0']),
                    'end', so_far.at + length(next['0']) + length(next['1']),
                    'value', next['1'])))))"""
    begins = "aggregate(stretches, array(0), (begins, stretch) -> concat(begins, array(element_at(begins, -1) + stretch.at)))"
    moved = "transform(stretch.spans, span -> struct(span.start + begin as start, span.end + begin as end, span.value as value))"
    # Transforming an array of one gives its element a name, so that it is worked out once.
    return F.expr(f"""
        flatten(flatten(transform(array({found}), found -> flatten(transform(
            array(transform(if(size(found) > 0, sequence(0, size(found) - 1, {_STRETCH}), array()), i -> {stretch})),
            stretches -> zip_with(stretches, slice({begins}, 1, size(stretches)), (stretch, begin) -> {moved}))))))""")


def _passes_luhn(digits: Column) -> Column:
    """Whether the doubled-digit sum from the right is a multiple of ten."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The checks that a match must pass; a failing match is dropped."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of(kind: str, text: str) -> Column:
    """Personal data of one kind in a text, in order."""
    holding = F.filter(_matches(text, PATTERNS[kind]), lambda span: _holds(kind, span["value"]))
    return F.transform(
        holding,
        lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value")
        ),
    )


def _terms_of(text: str) -> Column:
    """The different terms of a text, and whether each may be a name: not only in small letters."""

    def written(words: Column) -> Column:
        # Scripts without capitals tell nothing, so their words may all be names.
        names = F.filter(words, lambda word: (word != F.lower(word)) | (word == F.upper(word)))
        return F.struct(F.array_distinct(F.transform(words, F.lower)).alias("terms"), F.transform(names, F.lower).alias("names"))

    def marked(terms: Column, name: bool) -> Column:
        return F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(name).alias("name")))

    def listed(forms: Column) -> Column:
        both = forms["terms"], forms["names"]
        return F.concat(marked(F.array_intersect(*both), True), marked(F.array_except(*both), False))

    # Each step transforms an array of one, so that it is worked out once.
    words = F.array(F.array_distinct(F.split(text, r"[^\p{L}\p{M}]+")))
    return F.filter(F.flatten(F.transform(F.transform(words, written), listed)), lambda found: found["term"] != "")


def disclosing_terms(searched: DataFrame, others: DataFrame) -> DataFrame:
    """Terms of each text that leave at most ``GENERALISE_BITS`` of one of its entities hidden.

    ``searched`` has ``row``, ``text`` and the different ``entities`` of texts, ``others`` the
    ``text`` of those without any. Returns ``row``, ``term`` and ``hidden_bits``.
    """
    guarded = F.size("entities") > 0
    terms = searched.select(F.inline(_terms_of("text")), F.when(guarded, F.col("row")).alias("row"))
    terms = terms.unionByName(others.select(F.inline(_terms_of("text")), F.lit(None).cast("long").alias("row")))
    # A term can only disclose an entity if more than this share of its texts have one.
    # Everyday words drop out here, where each is one row.
    counts = (
        terms.groupBy("term")
        .agg(F.count("*").alias("anywhere"), F.count("row").alias("guarded"), F.min("row").alias("row"), F.max("name").alias("name"))
        .where(F.col("guarded") > F.col("anywhere") * 2**-GENERALISE_BITS)
        .checkpoint()
    )
    unseen = F.when(F.col("name"), UNSEEN_TEXTS).otherwise(UNSEEN_TEXTS_OF_WORDS)
    hidden = F.log2((F.col("anywhere") + unseen) / F.col("together")).alias("hidden_bits")
    # Most of the rest stand in a single text, together with all of its entities.
    single = counts.where("anywhere = 1").withColumn("together", F.lit(1)).select("row", "term", hidden)
    repeated = counts.where("anywhere > 1").select("term", "anywhere", "name")
    held = searched.where(guarded).select("row", "entities", F.explode(F.transform(_terms_of("text"), lambda t: t["term"])).alias("term"))
    pairs = join_few(held, repeated, "term").select("row", "term", "anywhere", "name", F.explode("entities").alias("entity")).checkpoint()
    telling = (
        pairs.groupBy("entity", "term", "anywhere", "name")
        .agg(F.count("*").alias("together"))
        .select("entity", "term", hidden)
        .where(F.col("hidden_bits") <= GENERALISE_BITS)
        .checkpoint()
    )
    several = join_few(pairs, telling, ["entity", "term"]).groupBy("row", "term").agg(F.min("hidden_bits").alias("hidden_bits"))
    return single.where(F.col("hidden_bits") <= GENERALISE_BITS).unionByName(several)


def _hiding_little(searched: DataFrame, texts: int) -> list[str]:
    """Entities in so many texts that they have less than ``GENERALISE_BITS`` to hide.

    Such as a support address below most texts, with which every word would keep company.
    There are at most a few times as many as a text has on average.
    """
    counts = searched.select(F.explode("entities").alias("entity")).groupBy("entity").count()
    return [row.entity for row in counts.where(F.col("count") > texts * 2**-GENERALISE_BITS).collect()]


def _places(searched: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the ``terms`` of each text stand outside its entities: ``start`` and ``end``."""
    affected = join_few(searched, terms.select("row").distinct().checkpoint(), "row", "left_semi")
    words = affected.select("row", F.inline(_matches("text", _WORD))).withColumn("term", F.lower("value"))
    placed = words.join(terms, ["row", "term"]).select("row", "start", "end", "term", "hidden_bits")
    # An entity overlaps a word if, of those that begin before the word's end, one ends after its start.
    entities = affected.select("row", F.inline("entities")).select(
        "row", "start", "end", F.lit(None).cast("string").alias("term"), F.lit(None).cast("double").alias("hidden_bits")
    )
    both = placed.unionByName(entities)
    known = F.when(F.col("term").isNull(), F.col("end"))
    so_far = Window.partitionBy("row").orderBy(F.when(F.col("term").isNull(), F.col("start")).otherwise(F.col("end") - 1))
    return both.withColumn("covered", F.max(known).over(so_far)).where("term IS NOT NULL AND coalesce(covered, 0) <= start").drop("covered")


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the places of personal data and of disclosing terms to every document.

    The column ``into`` holds ``kind``, ``start``, ``end`` (in code points, end exclusive),
    ``value`` and ``hidden_bits`` (of terms), by kind as in ``KINDS`` and then by place. It
    replaces a column of that name. Null and empty texts have none; repeated rows are each
    treated in full. Other columns stay as they are.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    element = "struct<kind:string,start:int,end:int,value:string,hidden_bits:double>"
    # Every pattern needs a digit or an @; only texts with one are searched and kept aside.
    likely = F.coalesce(F.col(text).rlike("[0-9@]"), F.lit(False))
    whole = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    searched = (
        documents.where(likely)
        .select(F.monotonically_increasing_id().alias("row"), whole.alias("document"), F.col(text).alias("text"))
        .withColumn("entities", F.concat(*(_spans_of(kind, "text") for kind in PATTERNS)))
        .checkpoint()
    )
    entities = F.array_distinct(F.transform("entities", lambda e: F.concat(e["kind"], F.lit(":"), F.lower(e["value"]))))
    named = searched.select("row", "text", entities.alias("entities"))
    known = F.array(*map(F.lit, _hiding_little(named, documents.count()))).cast("array<string>")
    named = named.withColumn("entities", F.array_except("entities", known))
    terms = disclosing_terms(named, documents.where(~likely).select(F.col(text).alias("text"))).checkpoint()
    hidden = (
        _places(searched, terms)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(F.lit("term"), "start", "end", "term", "hidden_bits").cast(element))).alias("terms"))
    )
    spans = F.concat(
        F.expr(f"transform(entities, e -> cast(struct(e.kind, e.start, e.end, e.value, null) as {element}))"),
        F.coalesce("terms", F.array().cast(f"array<{element}>")),
    )
    found = searched.join(hidden, "row", "left").select("document.*", spans.alias("_found"))
    none = documents.where(~likely).withColumn("_found", F.array().cast(f"array<{element}>"))
    return found.unionByName(none).withColumn(into, F.col("_found")).drop("_found")


def masked(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets, or removed.

    Terms that leave at most ``REMOVE_BITS`` hidden are removed. Overlapping spans are
    replaced together by the first one's placeholder.
    """
    label = f"if(span.kind = 'term' and span.hidden_bits <= {REMOVE_BITS}, '', concat('[', upper(span.kind), ']'))"
    # A span over several blocks is cut; only its first part has the label, and the others come
    # before any span that begins where they do.
    parts = f"""
        flatten(transform({spans}, span -> transform(sequence(span.start div {_BLOCK}, (span.end - 1) div {_BLOCK}), block -> struct(
            block, greatest(span.start - block * {_BLOCK}, 0) as start, span.start >= block * {_BLOCK} as begins,
            least(span.end - block * {_BLOCK}, {_BLOCK}) as end, if(span.start >= block * {_BLOCK}, {label}, '') as label))))"""
    block = f"""
        aggregate(
            filter(parts, part -> part.block = i),
            named_struct('at', 0L, 'done', ''),
            (so_far, part) -> named_struct(
                'at', greatest(so_far.at, part.end),
                'done', if(part.start < so_far.at, so_far.done,
                    concat(so_far.done, substring(block, int(so_far.at + 1), int(part.start - so_far.at)), part.label))),
            so_far -> concat(so_far.done, substring(block, int(so_far.at + 1))))"""
    # ``parts`` is worked out once for all blocks.
    blocks = f"regexp_extract_all({text}, '(?s).{{1,{_BLOCK}}}', 0)"
    return F.expr(f"if(size({spans}) = 0, {text}, array_join(flatten(transform(array(array_sort({parts})), parts -> transform({blocks}, (block, i) -> {block}))), ''))")
