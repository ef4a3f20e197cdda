"""Extract product fields from prose and other unlabelled layouts.

No layout is hard-coded. The model learns each field from the labelled documents: for every word
and bigram, it records the fraction of occurrences that fall inside each field. Boilerplate words
in unlabelled layouts, such as "please" or "INR", occur in no field and so mark field boundaries.
A field is then extracted as the token span with the highest log-odds score.
Prices and dates cannot be distinguished by form alone, so they are identified by context words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    try_to_date,
    when,
)

from quayside.functions.extractors import GROUPED_NUMBER
from quayside.functions.text import OPTIONAL_WHITESPACE, regexp_extract_or_null, strip
from quayside.functions.values import all_of, any_of, valid_date_or_null
from quayside.operators.joins import lookup_join
from quayside.operators.shaping import apply_extractors, first_match
from quayside.products import (
    CATEGORY_LABEL,
    ID_PREFIX,
    NAME_LABEL,
    PRICE_LABEL,
    PRODUCT_COLUMNS,
    PRODUCTS,
    VALIDITY_COLUMNS,
    VALIDITY_LABEL,
    extract_id,
    extract_validity,
)
from quayside.storage.scratch import store

_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*"

# Supported date formats: each Spark datetime pattern mapped to the regex that detects it.
_DATE_STYLES = {
    "yyyy-M-d": r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "d/M/yyyy": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "d.M.yyyy": r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
    "d MMM yyyy": rf"[0-9]{{1,2}} {_MONTH} [0-9]{{4}}",
    "MMM d, yyyy": rf"{_MONTH} [0-9]{{1,2}}, [0-9]{{4}}",
}
_DATE = "|".join(_DATE_STYLES.values())
_NUMBER = r"[0-9]++(?:,[0-9]{2,3}(?![0-9]))*+(?:\.[0-9]++)?(?![\p{L}\p{N}])"
_TOKEN = rf"(?U)[^\S\n]*+((?=[0-9A-Z])(?:{_DATE}|{_NUMBER})|\w+|\S|\n|\z)"
_DATE_PLACEHOLDER = "<date>"

_TEXT_FIELDS = ("p_id", "p_name", "p_category")
_FIELDS = (*_TEXT_FIELDS, "p_price")

# Texts in which words are counted: whole documents of both kinds, and each labelled field.
_TEXT_KINDS = ("unlabelled", "labelled", *_FIELDS)

# Weight of the prior for a word or bigram, as a pseudocount.
_SMOOTHING = 2.0
# Base prior, also used to clip probabilities away from 0 and 1.
_PRIOR_PROBABILITY = 0.001

# Cue words that appear next to a price, before a start date, and before an end date.
_PRICE_CUES = "rs|inr|₹|rupees|price|costs?"
_START_CUES = "from|since|between|start(?:s|ing)?|created"
_END_CUES = "to|and|until|till|through|before|by|ends?|expir(?:es|y|ing)"

# Case-insensitive label patterns that capture a value on the same line.
_REST_OF_LINE = r"[^\S\n]*+([^\n]*\S)"
_LENIENT_LABELS = {
    "p_name": f"(?iU){re.escape(NAME_LABEL)}{_REST_OF_LINE}",
    "p_category": f"(?iU){re.escape(CATEGORY_LABEL)}{_REST_OF_LINE}",
    "p_price": f"(?i){OPTIONAL_WHITESPACE.join(map(re.escape, PRICE_LABEL))}{OPTIONAL_WHITESPACE}({GROUPED_NUMBER.pattern})",
}
_ID_ANYWHERE = f"(?<![A-Za-z0-9])({ID_PREFIX}[0-9]+)"


def _word(masked: Column) -> Column:
    """Normalize a masked token: dates become a placeholder, numbers lose decimals and commas."""
    return (
        when(~masked.contains("9"), masked)
        .when(masked.rlike(f"^(?:{_DATE})$"), _DATE_PLACEHOLDER)
        .otherwise(replace(substring_index(masked, ".", 1), lit(",")))
    )


def _word_shape(word: Column) -> Column:
    """Return a word's character-class pattern, such as ``Aa9`` for ``Pr999999``."""
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        ("9+", "9"),
    ):
        word = regexp_replace(word, pattern, symbol)
    return word


def _tokenize_and_mask(
    texts: DataFrame, key_column: str, *extra_arrays: Column
) -> DataFrame:
    """Explode ``text`` into ``masked`` tokens with their ``index``, replacing every digit with 9.

    ``masked_before`` is the previous token. Each of ``extra_arrays`` holds one value per token.
    """
    masked = regexp_extract_all(regexp_replace("text", "[0-8]", "9"), lit(_TOKEN), 1)
    previous_tokens = array_prepend("masked", lit(None).cast("string")).alias(
        "masked_before"
    )
    return (
        texts.withColumn("masked", masked)
        .select(
            key_column,
            posexplode(arrays_zip("masked", previous_tokens, *extra_arrays)).alias(
                "index", "item"
            ),
        )
        .select(key_column, "index", "item.*")
        .filter(col("masked") != "")
    )


def _features() -> dict[str, Column]:
    word = _word(col("masked"))
    return {"word": word, "pair": concat(_word(col("masked_before")), lit(" "), word)}


def has_labels() -> Column:
    """Return whether any label matched in a parsed document. The id needs none and is ignored."""
    return any_of(col(name).isNotNull() for name in PRODUCT_COLUMNS if name != "p_id")


def _training_texts(documents: DataFrame) -> DataFrame:
    """Return each training ``text``, with the index of its kind in ``_TEXT_KINDS`` as ``part``."""
    is_complete = all_of(col(name).isNotNull() for name in PRODUCT_COLUMNS)
    text = col("file_text")
    price = col("p_price").try_cast("long").cast("string")
    texts = when(is_complete, array(lit(None), text, *_TEXT_FIELDS, price))
    texts = texts.when(~has_labels(), array(text))
    parsed = apply_extractors(documents, PRODUCTS.extractors)
    return parsed.select(posexplode(texts).alias("part", "text"))


def _explode_lines(documents: DataFrame, *key_columns: str) -> DataFrame:
    """Return each ``line`` of ``file_text``, its ``line_no``, and its first word as ``feature``."""
    lines = posexplode(split("file_text", "\n")).alias("line_no", "line")
    first_word = lower(regexp_extract_or_null(col("line"), r"^\P{L}*+(\p{L}+)"))
    return documents.select(*key_columns, lines).withColumn("feature", first_word)


def _count_unknown_labels(documents: DataFrame) -> DataFrame:
    """Count unknown words that start a line in fully labelled documents, after the first line."""
    known_labels = [NAME_LABEL, CATEGORY_LABEL, PRICE_LABEL[0], VALIDITY_LABEL]
    fully_labelled = documents.filter(
        all_of(col("file_text").contains(label) for label in known_labels)
    )
    known_words = [
        re.match("[a-z]+", label.lower())[0] for label in (ID_PREFIX, *known_labels)
    ]
    is_known = col("feature").isin(known_words) | col("feature").rlike(
        f"^(?:{_PRICE_CUES})$"
    )
    return (
        _explode_lines(fully_labelled)
        .filter((col("line_no") > 0) & ~is_known)
        .groupBy(lit("label").alias("kind"), "feature")
        .agg(count("*").alias("n_all"))
    )


def train_field_model(documents: DataFrame) -> DataFrame:
    """Count words and bigrams across documents, and per field in the complete ones.

    Returns ``kind`` (``word``, ``pair`` or ``shape``), ``feature``, ``n_all`` and a count per
    field. Unlabelled documents contribute only recurring words, which indicate boilerplate; a
    single occurrence or a bigram there could equally belong to a new product. A shape counts each
    distinct word once, since it is the backoff for unseen words. Rows of kind ``label`` identify
    lines that contain none of the fields, such as barcode or offer lines.
    """
    count_columns = ("n_all", *_FIELDS)
    repeat_count = when(col("kind") == "word", col("unlabelled") - 1)
    n_all = col("labelled") + greatest(repeat_count, lit(0))
    counts = store(
        _tokenize_and_mask(_training_texts(documents), "part")
        .groupBy("masked_before", "masked")
        .agg(
            *(
                count_if(col("part") == i).alias(name)
                for i, name in enumerate(_TEXT_KINDS)
            )
        )
        .withColumns(_features())
        .unpivot(list(_TEXT_KINDS), ["word", "pair"], "kind", "feature")
        .groupBy("kind", "feature")
        .agg(*(F.sum(name).alias(name) for name in _TEXT_KINDS))
        .select("kind", "feature", n_all.alias("n_all"), *_FIELDS)
        .filter(col("feature").isNotNull() & (col("n_all") > 0))
    ).rows
    shapes = (
        counts.filter(col("kind") == "word")
        .groupBy(
            lit("shape").alias("kind"), _word_shape(col("feature")).alias("feature")
        )
        .agg(*(F.sum(col(name) / col("n_all")).alias(name) for name in count_columns))
    )
    unknown_labels = _count_unknown_labels(documents)
    return shapes.unionByName(counts).unionByName(
        unknown_labels, allowMissingColumns=True
    )


def _with_counts(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's counts for each token's word, bigram and shape, as ``<kind>_counts``."""
    counts_lookup = store(
        model.select("kind", "feature", struct("n_all", *_FIELDS).alias("counts"))
    )
    features = {
        "word": col("word"),
        "pair": col("pair"),
        "shape": _word_shape(col("word")),
    }
    rows = tokens
    for kind, feature in features.items():
        join_keys = {"kind": lit(kind), "feature": feature}
        sample = tokens.withColumns(join_keys)
        rows = lookup_join(
            rows.withColumns(join_keys),
            counts_lookup,
            list(join_keys),
            sample_from=sample,
        )
        rows = rows.withColumnRenamed("counts", f"{kind}_counts").drop(*join_keys)
    return rows


def _smoothed_probability(kind: str, field: str, prior: Column) -> Column:
    """Estimate the probability that a feature falls inside a field, smoothed towards ``prior``."""
    counts = col(f"{kind}_counts")
    smoothed = (counts[field] + _SMOOTHING * prior) / (counts["n_all"] + _SMOOTHING)
    return coalesce(smoothed, prior)


def _word_probability(field: str) -> Column:
    return _smoothed_probability(
        "word", field, _smoothed_probability("shape", field, lit(_PRIOR_PROBABILITY))
    )


def _log_odds(probability: Column) -> Column:
    probability = least(
        greatest(probability, lit(_PRIOR_PROBABILITY)), lit(1 - _PRIOR_PROBABILITY)
    )
    return log(probability / (1 - probability))


def _with_best_spans(tokens: DataFrame) -> DataFrame:
    """Add, per text field, the score, first and last index of the best span ending at each token.

    A span's score sums the log-odds of its words and bigrams; a bigram counts twice, once per word.
    The best span ending at a token starts where the prefix sum is lowest (maximum subarray). Each
    window partition holds one document.
    """
    running_window = Window.partitionBy("file_name").orderBy("index")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    scores, prefix_sums, spans = {}, {}, {}
    for field in _TEXT_FIELDS:
        word_score, bigram_score, total = (
            col(f"{field}_{suffix}") for suffix in ("own", "link", "total")
        )
        scores[f"{field}_own"] = _log_odds(_word_probability(field))
        scores[f"{field}_link"] = 2 * _log_odds(
            _smoothed_probability("pair", field, lit(0.5))
        )
        prefix_sums[f"{field}_total"] = F.sum(word_score + bigram_score).over(
            running_window
        )
        start = F.min(struct((total - word_score).alias("sum"), "index")).over(
            running_window
        )
        spans[f"{field}_run"] = struct(
            (total - start["sum"]).alias("score"),
            start["index"].alias("first"),
            col("index").alias("last"),
        )
    scores |= {
        "price_share": _word_probability("p_price"),
        "was_price": col("word_counts.p_price") > 0,
    }
    scored_tokens = tokens.withColumns(scores).select(
        "file_name", "index", "token", "word", *scores
    )
    return scored_tokens.withColumns(prefix_sums).withColumns(spans)


def _parse_date(token: Column) -> Column:
    abbreviated = regexp_replace(strip(token), "(?<=[A-Z][a-z]{2})[a-z]+", "")
    candidates = (
        when(abbreviated.rlike(f"^{pattern}$"), try_to_date(abbreviated, date_format))
        for date_format, pattern in _DATE_STYLES.items()
    )
    return valid_date_or_null(coalesce(*candidates))


def _aggregate_validity_dates(day: Column, left_context: Column) -> dict[str, Column]:
    """Aggregate a document's dates into its validity start and end dates.

    The first date after a start or end cue is used for that bound. Otherwise the earliest uncued
    date is the start, and the latest is the end, unless it is the document's only date.
    """
    has_start_cue, has_end_cue = (
        left_context.rlike(rf"\b(?:{cues})\b") for cues in (_START_CUES, _END_CUES)
    )
    start, end = (
        min_by(day, when(has_cue & day.isNotNull(), col("index")))
        for has_cue in (has_start_cue, has_end_cue)
    )
    uncued_date = when(~has_start_cue & ~has_end_cue, day)
    fallback_end = when(
        start.isNotNull() | (count(uncued_date) > 1), F.max(uncued_date)
    )
    return dict(
        zip(
            VALIDITY_COLUMNS,
            (coalesce(start, F.min(uncued_date)), coalesce(end, fallback_end)),
        )
    )


def extract_unlabelled_fields(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``file_name`` and the six fields of each document, extracted without using labels.

    Id, name and category take their best span if its score is positive. The price is a number
    outside these spans: one next to a cue, or else the most probable one with a known price format.
    """
    texts = documents.select("file_name", col("file_text").alias("text"))
    raw_tokens = regexp_extract_all("text", lit(_TOKEN), 0).alias("token")
    tokens = _tokenize_and_mask(texts, "file_name", raw_tokens).withColumns(_features())
    token_window = Window.partitionBy("file_name").orderBy("index")
    document_window = token_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = {field: col(f"{field}_run") for field in _TEXT_FIELDS}
    best_spans = {
        name: F.max(when(span["score"] > 0, span)).over(document_window)
        for name, span in spans.items()
    }
    index, word = col("index"), col("word")
    previous_word = lag(word).over(token_window)
    # A cue may skip one token, as in "expires on" or "Rs.", unless that token is a date or number.
    follows_value = (previous_word == _DATE_PLACEHOLDER) | previous_word.startswith("9")
    left_context = concat_ws(
        " ", when(~follows_value, lag(word, 2).over(token_window)), previous_word
    )
    scored_tokens = _with_best_spans(_with_counts(tokens, model)).withColumns(
        {
            **best_spans,
            "before": lower(left_context),
            "after": lower(lead(word, default="").over(token_window)),
            "day": when(word == _DATE_PLACEHOLDER, _parse_date(col("token"))),
        }
    )
    in_span = {
        name: index.between(col(name)["first"], col(name)["last"])
        for name in best_spans
    }

    def extract_span_text(field: str) -> Column:
        span_tokens = collect_list(when(in_span[field], struct("index", "token")))
        return nullif(strip(array_join(sort_array(span_tokens)["token"], "")), lit(""))

    has_price_cue = concat_ws(" ", "before", "after").rlike(
        f"(?<![a-z])(?:{_PRICE_CUES})(?![a-z])"
    )
    is_unassigned_number = word.rlike("^9+$") & ~any_of(in_span.values()).eqNullSafe(
        True
    )
    price_rank = when(
        is_unassigned_number & (has_price_cue | col("was_price")),
        struct(has_price_cue, "price_share", -index),
    )
    return scored_tokens.groupBy("file_name").agg(
        *(extract_span_text(field).alias(field) for field in _TEXT_FIELDS),
        GROUPED_NUMBER.parse(strip(max_by("token", price_rank))).alias("p_price"),
        *(
            day.alias(name)
            for name, day in _aggregate_validity_dates(
                col("day"), col("before")
            ).items()
        ),
    )


def _extract_labelled_fields(documents: DataFrame) -> DataFrame:
    """Extract fields by case-insensitive label matching, and the id from anywhere in the text."""
    text = col("file_text")
    extracted = {
        field: regexp_extract_or_null(text, pattern)
        for field, pattern in _LENIENT_LABELS.items()
    }
    extracted.update(
        p_id=regexp_extract_or_null(text, _ID_ANYWHERE),
        p_price=GROUPED_NUMBER.parse(extracted["p_price"]),
    )
    parsed = apply_extractors(
        documents, {VALIDITY_COLUMNS: extract_validity}
    ).withColumns(extracted)
    return parsed.select(
        "file_name", *PRODUCT_COLUMNS, has_labels().alias("labelled"), text
    )


def _strip_labelled_content(parsed: DataFrame, model: DataFrame) -> DataFrame:
    """Remove already extracted text and lines with unknown labels from labelled documents."""
    remaining_text = col("file_text")
    for pattern in _LENIENT_LABELS.values():
        remaining_text = regexp_replace(remaining_text, pattern, "")
    lines = _explode_lines(
        parsed.filter("labelled").withColumn("file_text", remaining_text), "file_name"
    )
    unknown_labels = model.filter(col("kind") == "label").select("feature", "n_all")
    remaining_lines = collect_list(
        when(col("n_all").isNull(), struct("line_no", "line"))
    )
    return (
        lookup_join(lines, unknown_labels, ["feature"])
        .groupBy("file_name")
        .agg(array_join(sort_array(remaining_lines)["line"], "\n").alias("file_text"))
        .union(parsed.filter(~col("labelled")).select("file_name", "file_text"))
    )


def extract_fields_with_fallback(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Extract each field by its label, falling back to the model for missing values.

    ``method`` is ``labels``, ``model`` for a document without any label, or ``mixed``.
    """
    parsed = _extract_labelled_fields(documents)
    has_missing_fields = any_of(col(name).isNull() for name in PRODUCT_COLUMNS)
    complete = parsed.filter(~has_missing_fields).select(
        "file_name", *PRODUCT_COLUMNS, lit("labels")
    )
    incomplete = store(parsed.filter(has_missing_fields)).rows
    predictions = extract_unlabelled_fields(
        _strip_labelled_content(incomplete, model), model
    )
    prediction = col("guess")
    filled = {name: coalesce(name, prediction[name]) for name in PRODUCT_COLUMNS}
    fallback_id = when(col("labelled"), extract_id(col("file_text")))
    filled["p_id"] = coalesce(filled["p_id"], fallback_id)
    uses_prediction = any_of(
        col(name).isNull() & prediction[name].isNotNull() for name in PRODUCT_COLUMNS
    )
    method = first_match(
        {"model": ~col("labelled"), "mixed": uses_prediction}, "labels"
    )
    predictions = predictions.select(
        "file_name", struct(*PRODUCT_COLUMNS).alias("guess")
    )
    return (
        incomplete.join(predictions, "file_name", "left")
        .withColumns({**filled, "method": method})
        .select("file_name", *PRODUCT_COLUMNS, "method")
        .union(complete)
    )
