"""Report messages as lines: HTML tables and template filling.

A message is a DataFrame of lines, ordered by part and line number, which a mailer writes out one
after another. Every row of a report becomes a line, so no list is cut short and no message has
to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER, FOOTER = -1, 2 ** 63 - 1
TEXT_SLOT = "{texto}"

# A plain message frame; callers pass their own branded template with the same slot.
DEFAULT_TEMPLATE = "<html><body>" + TEXT_SLOT + "</body></html>"


def escape_html(c: Column) -> Column:
    """Escape the characters that would break HTML text."""
    for ch, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(ch), F.lit(entity))
    return c


def _cell(c: str, dtype: T.DataType) -> Column:
    text = F.col(c).cast("string")
    if isinstance(dtype, T.DateType):
        text = F.date_format(F.col(c), "yyyy-MM-dd")
    return F.concat(F.lit('<td align="center">'), F.coalesce(escape_html(text), F.lit("")),
                    F.lit("</td>"))


def table_digest(df: DataFrame, order_by: list[str]) -> DataFrame:
    """HTML table lines ``(line_no, html)`` for every row of ``df``.

    Line numbers ascend in ``order_by`` order, with gaps; the header comes
    first and the closing line last. Cells are centred and escaped.
    """
    head = "".join(f"<th>{c}</th>" for c in df.columns)
    cells = [_cell(f.name, f.dataType) for f in df.schema.fields]
    # Ids grow with the partitions of a sorted DataFrame and within each.
    body = df.orderBy(*order_by).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))
    edges = df.sparkSession.createDataFrame(
        [(HEADER, f'<table border="1"><thead><tr>{head}</tr></thead><tbody>'),
         (FOOTER, "</tbody></table>")], "line_no long, html string")
    return edges.unionByName(body)


def literal_part(spark: SparkSession, part_no: int, html: str) -> DataFrame:
    """One fixed message line."""
    return spark.createDataFrame([(part_no, 0, html)], "part_no int, line_no long, html string")


def value_part(one_row: DataFrame, part_no: int, html: Column) -> DataFrame:
    """One message line computed from a one-row DataFrame (e.g. a count)."""
    return one_row.select(F.lit(part_no).alias("part_no"), F.lit(0).cast("long").alias("line_no"),
                          html.alias("html"))


def digest_part(digest: DataFrame, part_no: int) -> DataFrame:
    """The lines of a digest as one part of a message."""
    return digest.select(F.lit(part_no).alias("part_no"), "line_no", "html")


def fill_template(lines: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """``lines`` between what the template has before and after its text slot."""
    before, after = template.split(TEXT_SLOT)
    spark = lines.sparkSession
    return (literal_part(spark, -1, before).unionByName(lines)
            .unionByName(literal_part(spark, 1_000, after)))
