"""Column expressions on arrays of spans, each with a ``kind``, a ``start`` and an exclusive ``end`` in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<kind>``. Overlapping spans are merged and take the kind of the first."""
    sorted_spans = F.array_sort(
        F.transform(spans, lambda span: F.struct(span.start, span.end, span.kind))
    )

    def build_state(output: Column, position: Column) -> Column:
        return F.struct(output.alias("done"), position.cast("int").alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(text, acc.position + 1, span.start - acc.position)
        redacted = F.concat(acc.done, preceding_text, F.lit("<"), span.kind, F.lit(">"))
        output = F.when(span.start >= acc.position, redacted).otherwise(acc.done)
        return build_state(output, F.greatest(acc.position, span.end))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.done, F.substr(text, acc.position + 1))

    return F.aggregate(
        sorted_spans, build_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
