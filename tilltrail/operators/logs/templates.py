"""Extracts recurring templates from the log lines that the parser rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import percentage
from tilltrail.operators.logs.parsing import (
    IS_REQUEST,
    REFERRER_AND_AGENT,
    REQUEST_OUTCOME,
)
from tilltrail.plans.lineage import checkpoint

# Masks for variable fields that don't distinguish log formats, applied in order. Punctuation and whitespace
# are preserved because they are the usual cause of parse failures.
_MASKS = (
    (REFERRER_AND_AGENT, ' "<referrer>" "<agent>"'),
    (r'(?s)^((?:[^"]*+"[^"]*+")*+[^"]*+")[^"]++\z', "$1<unclosed>"),
    (
        r"^(\s*+)\S++(?=\s++\S++\s++(?:\S++\s++){1,2}\[)|\b\d++(?:\.\d++){3}\b",
        "$1<client>",
    ),
    (r"(?<=\s-\s)\S++(?=\s++\[)", "<user>"),
    (r"\d\d/[A-Z][a-z]{2}/\d{4}(?::\d\d){3}", "<time>"),
    (r'(?<=")[A-Za-z]++(?=\s++/)', "<method>"),
    (r"HTTP/[\d.]++", "<protocol>"),
    (r'(?<=[\s"])/[^\s"]*+', "<resource>"),
    (r'(?<=" \d{3} )-(?!\S)|\d++', "<n>"),
    (r"\t", "<tab>"),
    (r"^ | \z", "<space>"),
    (r"^\z", "<empty>"),
)
_WORD = r"(?<![<\p{L}])\p{L}++"


def extract_reject_templates(lines: DataFrame) -> DataFrame:
    """Return one row per template of rejected lines, with the reject reason, line count, share and an example.

    Lines are grouped by ``shape``: their text with the variable fields and all other words masked. A word is restored
    in the ``template`` if it is identical across the group, which reveals the constant text of unsupported formats.
    """
    masked = expr("coalesce(line, '')")
    for pattern, placeholder in _MASKS:
        masked = regexp_replace(masked, pattern, placeholder)
    rejected = lines.filter(f"line IS NULL OR NOT {IS_REQUEST}")
    variants = checkpoint(
        rejected.groupBy(
            *aliased_columns(reason=REQUEST_OUTCOME), masked.alias("masked")
        )
        .agg(
            *aliased_columns(
                line_count="count(*)", example="min(struct(line_id, line))"
            )
        )
        .select(
            "*",
            *aliased_columns(
                shape=f"sha2(to_json(struct(reason, split(masked, r'{_WORD}'))), 256)"
            ),
        )
    )
    # All lines of a shape have the same word count, so each collected list is bounded by the length of one line.
    template_words = (
        variants.selectExpr(
            "shape",
            f"posexplode(regexp_extract_all(masked, r'{_WORD}', 0)) AS (place, word)",
        )
        .groupBy("shape", "place")
        .agg(*aliased_columns(word="if(min(word) = max(word), min(word), '<word>')"))
        .groupBy("shape")
        .agg(
            *aliased_columns(words="sort_array(collect_list(struct(place, word))).word")
        )
    )
    shapes = variants.groupBy("shape", "reason").agg(
        *aliased_columns(
            between=f"split(min(masked), r'{_WORD}')",
            line_count="sum(line_count)",
            example="min(example)",
        )
    )
    template_expr = "array_join(zip_with(between, coalesce(words, array()), (text, word) -> concat_ws('', text, word)), '')"
    return (
        shapes.join(template_words, "shape", "left")
        .withColumn("all_dropped", variants.select(F.sum("line_count")).scalar())
        .selectExpr(
            f"{template_expr} AS template",
            "reason",
            "line_count",
            f"{percentage('line_count', 'all_dropped')} AS share_pct",
            "example.line_id AS example_line_id",
            "example.line AS example_line",
        )
    )
