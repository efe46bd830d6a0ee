"""Finding benchmark items in documents, also with other numbers, names or units filled in.

Both sides are turned into templates, in which those values are typed placeholders. Windows of the
templates are hash-joined, and a match is then checked slot by slot: a re-parameterised question
replaces each value of the original by one value throughout. An item too short for a template is
looked for word by word. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_set,
    count_distinct,
    elt,
    explode,
    explode_outer,
    expr,
    flatten,
    inline_outer,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from geovalue.llm.frames import filter_by_ids, select_id_and_text
from geovalue.operators.skew import broadcast_if_few, splittable_join
from geovalue.scratch import materialize

# Units of money, length, mass, volume, time and speed, and shares, in lower case.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros pound pounds yen
    mm cm km meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons pint pints cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    mph kph % percent degree degrees
""".split()

# Words that often open a sentence of a question. Their capital letter does not make them names.
SENTENCE_STARTERS = """
    The This That These Those There Then An Each Every All Some No Its His Her Their
    He She It We You They Who What When Where Which Why How
    If And But Or So As After Before At By For From In Of On To With
    Is Are Was Were Do Does Did Can Find Given Let Suppose
""".split()

_PLACEHOLDERS = ("<unit>", "<number>", "<name>")
# A token is a name of up to three capitalised words, any other word, a number or a unit's sign.
_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_STARTERS)})(?![\p{{L}}\p{{M}}]))[\p{{L}}\p{{M}}]++"
_VALUE_PATTERN = "[0-9]++(?:[.,][0-9]++){0,8}|[$€£¥%]"
_TOKEN_PATTERN = (
    rf"{_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}}|[\p{{L}}\p{{M}}]++|{_VALUE_PATTERN}"
)
# A part of a token is one word of a name, or one letter of a script that is written without spaces.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
_UNSPACED_CHAR_CLASS = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
_SUBTOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_CHAR_CLASS}]]++|[\p{{L}}\p{{M}}]\p{{M}}*+|{_VALUE_PATTERN}"


@dataclass(frozen=True)
class MatchConfig:
    """When a document counts as holding a benchmark item.

    Windows have `window` tokens, and a shorter item is one window. One window with unchanged values
    is enough. Windows with changed values must be consistent. Unless they cover the whole item,
    they must also hold `min_fixed_words` words that are no slots, and cover `min_tokens` tokens or
    `min_coverage` of the item.

    An item of fewer than `min_item_tokens` must be quoted whole, in any case and punctuation. It is
    ignored as a mere phrase if it has fewer than `min_item_words`. Every word of a name counts, and
    a letter of a script without spaces counts half.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_fixed_words: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_item_words: int = 3


def _casefold(token: Column) -> Column:
    return replace(lower(token), lit("ß"), lit("ss"))


def tokenize(text: Column | str) -> Column:
    """The tokens of a text. White space and other punctuation are dropped."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _slot_type(token: Column, folded: Column) -> Column:
    """The place of a token's type in `_PLACEHOLDERS`, counted from 1; 0 for a fixed word."""
    return (
        when(folded.isin(UNITS), 1)
        .when((token >= "0") & (token < ":"), 2)
        .when((token != folded) & token.rlike(f"^{_NAME_PATTERN}"), 3)
        .otherwise(0)
    )


def to_template(tokens: Column | str) -> Column:
    """Tokens in lower case, with `<number>`, `<unit>` and `<name>` in place of such values.

    Every capitalised word but the `OPENERS` is taken for a name, in items and documents alike.
    """

    def canonical(token: Column, folded: Column) -> Column:
        return elt(_slot_type(token, folded) + 1, folded, *map(lit, _PLACEHOLDERS))

    return zip_with(tokens, transform(tokens, _casefold), canonical)


def _hash_template_windows(rows: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """The `start`, `width` and template hash (`window`) of each run of `tokens` of those widths.

    A window of hardly anything but slots would meet every table of numbers, so it keeps its values.
    """

    def code(token: Column, folded: Column) -> Column:
        return shiftleft(xxhash64(folded), 2).bitwiseOR(_slot_type(token, folded))

    def window(width: int) -> Column:
        own = [f"coalesce(get(codes, start + {place}), 0)" for place in range(width)]
        fixed_words = " + ".join(f"int({each} & 3 = 0)" for each in own)
        template = ", ".join(f"if({each} & 3 = 0, {each}, {each} & 3)" for each in own)
        hashed = (
            f"if({fixed_words} > 1, xxhash64({template}), xxhash64({', '.join(own)}))"
        )
        return expr(f"struct({width} AS width, {hashed} AS window)")

    codes = zip_with("tokens", transform("tokens", _casefold), code)
    starts = f"sequence(0, greatest(size(codes) - {min(widths)}, 0))"
    # The outer generators keep the optimiser from adding filters that compute the codes again.
    return (
        rows.select(key, codes.alias("codes"))
        .selectExpr(key, "codes", f"explode_outer({starts}) AS start")
        .select("*", inline_outer(array(*map(window, widths))))
        .selectExpr(key, "start", "width", "window", "size(codes) AS size")
        .filter("start + width <= size")
    )


def _build_item_variants(items: DataFrame, rules: MatchConfig) -> DataFrame:
    """Each item's tokens and template, as written and as a copy in one letter case would read."""
    forms = items.select("item_id", explode(array("text", lower("text"))).alias("text"))
    forms = forms.select("item_id", tokenize("text").alias("tokens"))
    forms = forms.select(
        "item_id",
        "tokens",
        to_template("tokens").alias("template"),
        transform("tokens", _casefold).alias("item_values"),
    )
    return (
        forms.filter(size("template") >= rules.min_item_tokens)
        .groupBy("template", "item_values")
        .agg(F.min("item_id").alias("item_id"), F.min("tokens").alias("tokens"))
        .withColumn("form", xxhash64("template", "item_values"))
    )


def _find_alignments(
    docs: DataFrame, forms: DataFrame, rules: MatchConfig
) -> DataFrame:
    """The matching windows, as the `starts` in an item, by document, item and `shift` between them.

    Only hashes and positions reach the join, and a group is no larger than an item.
    """
    short = (
        forms.selectExpr("size(template) AS size")
        .filter(f"size < {rules.window}")
        .distinct()
    )
    widths = [rules.window, *(row.size for row in short.collect())]
    wanted = _hash_template_windows(forms, "form", widths).filter(
        f"width = least(size, {rules.window})"
    )
    wanted = materialize(wanted.selectExpr("window", "form", "start AS item_start"))
    tokenised = docs.select("doc_id", tokenize("text").alias("tokens"))
    hits = _hash_template_windows(tokenised, "doc_id", widths).join(
        broadcast_if_few(wanted), "window"
    )
    return hits.groupBy(
        "doc_id", "form", "width", expr("start - item_start AS shift")
    ).agg(sort_array(collect_set("item_start")).alias("starts"))


def _score_alignments(aligned: DataFrame, rules: MatchConfig) -> DataFrame:
    """Judge each alignment, given the document's `values` that lie opposite the item's tokens."""
    covered = (
        "array_distinct(flatten(transform(starts, s -> sequence(s, s + width - 1))))"
    )
    slots = """transform(filter(covered, p -> startswith(template[p], '<')),
        p -> struct(template[p] AS type, item_values[p] AS original, values[p - starts[0]] AS found)
    )"""
    quoted = """exists(starts,
        s -> slice(item_values, s + 1, width) = slice(values, s - starts[0] + 1, width)
    )"""
    measured = aligned.withColumn("covered", expr(covered)).selectExpr(
        "doc_id",
        "item_id",
        "shift",
        "shift + starts[0] AS first_token",
        "size(covered) AS n_tokens",
        "size(covered) / size(template) AS coverage",
        f"{slots} AS slots",
        f"{quoted} AS quoted",
    )
    # Equal values must stay equal, and different names must stay different.
    consistent = """NOT exists(bindings, a -> exists(bindings, b -> a.type = b.type AND
        if(a.original = b.original, a.found != b.found, a.type = '<name>' AND a.found = b.found)
    ))"""
    # A name at the edge of a quotation can run on into a capitalised word beside it.
    changes = "filter(bindings, s -> NOT contains(' ' || s.found || ' ', ' ' || s.original || ' '))"
    specific = col("n_tokens") - size("slots") >= rules.min_fixed_words
    long = (col("n_tokens") >= rules.min_tokens) | (
        col("coverage") >= rules.min_coverage
    )
    enough = (col("coverage") == 1) | (specific & long)
    return (
        measured.withColumn("bindings", array_distinct("slots"))
        .withColumn("changes", expr(changes))
        .withColumn("consistent", expr(consistent))
        .withColumn("contaminated", col("quoted") | (col("consistent") & enough))
        .drop("slots", "bindings")
    )


def _split_subtokens(text: Column | str) -> Column:
    return transform(regexp_extract_all(text, lit(_SUBTOKEN_PATTERN), 0), _casefold)


def _select_short_items(items: DataFrame, rules: MatchConfig) -> DataFrame:
    """The `parts` of the items that have too few tokens for a template, but enough words."""
    letters = size(
        F.filter("parts", lambda part: part.rlike(f"^[{_UNSPACED_CHAR_CLASS}]"))
    )
    return (
        items.filter(size(tokenize("text")) < rules.min_item_tokens)
        .select("item_id", _split_subtokens("text").alias("parts"))
        .filter(size("parts") - letters / 2 >= rules.min_item_words)
        .groupBy("parts")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("form", xxhash64("parts"))
    )


def _find_short_item_matches(
    docs: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """The places where a document has all parts of a short item, whatever its tokens are there."""
    runs = (xxhash64(F.slice("parts", col("start") + 1, width)) for width in widths)
    hits = materialize(
        docs.select("doc_id", _split_subtokens("text").alias("parts"))
        .selectExpr(
            "*", "explode_outer(sequence(0, greatest(size(parts) - 1, 0))) AS start"
        )
        .select("doc_id", "start", explode_outer(array(*runs)).alias("form"))
        .join(
            broadcast_if_few(items.selectExpr("form", "size(parts) AS width")), "form"
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("form", "start", "width")).alias("hits"))
    )
    owners = transform(
        tokenize("text"),
        lambda token, n: array_repeat(n, regexp_count(token, lit(_SUBTOKEN_PATTERN))),
    )
    excerpts = (
        filter_by_ids(docs, "doc_id", hits.select("doc_id"), listed=True)
        .join(hits, "doc_id")
        .withColumns({"parts": _split_subtokens("text"), "owners": flatten(owners)})
        .select("doc_id", "parts", "owners", inline_outer("hits"))
        .selectExpr(
            "doc_id",
            "form",
            "slice(parts, start + 1, width) AS found",
            "get(owners, start) AS first_token",
            "get(owners, start + width - 1) - get(owners, start) + 1 AS n_tokens",
        )
    )
    confirmed = splittable_join(excerpts, items, ["form"]).filter("found = parts")
    return confirmed.selectExpr(
        "doc_id",
        "item_id",
        "first_token AS shift",
        "first_token",
        "n_tokens",
        "1D AS coverage",
        "array() AS changes",
        *(f"true AS {name}" for name in ("quoted", "consistent", "contaminated")),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per place where a document follows the template of an item (`item_id`, `text`).

    Columns: `doc_id`, `item_id`, `first_token`, `n_tokens`, `coverage` of the item, `quoted` (a
    window is unchanged), the `changes` of slot values, `consistent`, and `contaminated`.
    Null and empty texts and rows with a null id match nothing. Rows that share an id are reported
    under it once. Of items that differ only in punctuation, the lowest id is reported.
    """
    docs = select_id_and_text(docs, id_column, text_column).filter("doc_id IS NOT NULL")
    forms = materialize(
        _build_item_variants(benchmark.select("item_id", "text"), rules)
    )
    aligned = materialize(_find_alignments(docs, forms, rules))
    suspects = filter_by_ids(docs, "doc_id", aligned.select("doc_id"), listed=True)
    suspects = suspects.select("doc_id", tokenize("text").alias("tokens"))
    opposite = expr(
        "slice(tokens, shift + starts[0] + 1, array_max(starts) - starts[0] + width)"
    )
    excerpts = (
        aligned.join(suspects, "doc_id")
        .select(*aligned.columns, opposite.alias("tokens"))
        .distinct()
        .withColumns(
            {"values": transform("tokens", _casefold), "shape": to_template("tokens")}
        )
    )
    # Hashes only propose a match; the templates themselves confirm it.
    confirmed = splittable_join(excerpts, forms.drop("tokens"), ["form"]).filter(
        """forall(starts,
            s -> slice(template, s + 1, width) = slice(shape, s - starts[0] + 1, width)
        )"""
    )
    judged = _score_alignments(confirmed, rules)
    short = _select_short_items(benchmark.select("item_id", "text"), rules)
    if widths := [
        width for (width,) in short.select(size("parts")).distinct().collect()
    ]:
        judged = judged.unionByName(
            _find_short_item_matches(docs, materialize(short), widths)
        )
    place = ["doc_id", "item_id", "shift"]
    verdict = struct(*(name for name in judged.columns if name not in place))
    # Both forms of an item can match in one place.
    best = max_by(verdict, struct("contaminated", "n_tokens", verdict)).alias("best")
    return judged.groupBy(*place).agg(best).select("doc_id", "item_id", "best.*")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: `doc_id`, `contaminated`, `n_items`, the best `coverage` and `reparameterised`."""
    matches = find_benchmark_matches(docs, benchmark, rules, id_column, text_column)
    found = (
        matches.filter("contaminated")
        .groupBy("doc_id")
        .agg(
            count_distinct("item_id").alias("n_items"),
            F.max("coverage").alias("coverage"),
            expr("bool_or(consistent AND size(changes) > 0) AS reparameterised"),
        )
    )
    ids = select_id_and_text(docs, id_column, text_column).select("doc_id")
    return ids.join(found, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows, with all their columns, whose id is not that of a contaminated document."""
    matches = find_benchmark_matches(docs, benchmark, rules, id_column, text_column)
    contaminated = materialize(
        matches.filter("contaminated").select("doc_id").distinct()
    )
    return filter_by_ids(docs, id_column, contaminated, listed=False)
