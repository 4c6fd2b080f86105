"""Labels texts based on their spoiler markup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.functions import spoilers


def with_label(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add `contains_spoiler`, which is true if the text has at least one spoiler span."""
    return rows.withColumn("contains_spoiler", spoilers.has_span(text))


def with_span_measures(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add `contains_spoiler`, `n_spans` and `hidden_chars` (spoiler length in code points)."""
    with_spoiler_texts = rows.withColumn(
        "hidden_texts", spoilers.extract_spoiler_texts(text)
    )
    measures = {
        "contains_spoiler": F.size("hidden_texts") > 0,
        "n_spans": F.size("hidden_texts"),
        "hidden_chars": F.length(F.array_join("hidden_texts", "")),
    }
    return with_spoiler_texts.withColumns(measures).drop("hidden_texts")


def explode_spans(rows: DataFrame, text: str = "text") -> DataFrame:
    """Return one row per span, with its index `pos`, `notation`, `hidden` text and `topic`."""
    spans = rows.select(
        "*", F.posexplode(spoilers.extract_spans(text)).alias("pos", "markup")
    )
    markup = F.col("markup")
    span_columns = {
        "notation": spoilers.span_notation(markup),
        "hidden": spoilers.span_hidden(markup),
        "topic": spoilers.span_topic(markup),
    }
    return spans.withColumns(span_columns).drop("markup")
