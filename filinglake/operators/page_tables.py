"""Extract titles, years, units and revenue lines from the tables parsed by ``sources.page_tables``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.amounts import (
    FOOTNOTE_MARKER_PATTERN,
    parse_money,
    unit_mark,
    unit_multiplier,
)
from filinglake.functions.columns import TOTAL, evaluate_once
from filinglake.functions.names import is_total_line, strip_footnote_marker
from filinglake.operators.irregular_tables import (
    extract_first_match,
    is_revenue,
    kind_of,
)

YEAR_SUFFIX_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})\z"


def with_table_metadata(tables: DataFrame) -> DataFrame:
    """Add each table's ``title``, ``header_row``, ``unit_mark`` and ``scale``.

    The title is the table's ``lead`` text. The header is the first row with a cell that ends in a year, excluding the
    first column. The unit is the first one found in the cells, falling back to the title.
    """
    year_cells = F.filter(
        "cells",
        lambda cell: (cell["col_pos"] > 0)
        & cell["cell_text"].rlike(YEAR_SUFFIX_PATTERN),
    )
    return (
        tables.withColumns(
            {
                "title": F.array_join("lead", " "),
                "header_row": F.get(year_cells, 0)["row_pos"],
            }
        )
        .withColumn(
            "unit_mark", unit_mark(F.concat_ws("|", "cells.cell_text", "title"))
        )
        .withColumn("scale", unit_multiplier("unit_mark"))
    )


def extract_revenue_lines(tables: DataFrame, document_key: Sequence[str]) -> DataFrame:
    """Extract amounts from tables whose ``lead`` indicates a segment or geographic breakdown and no non-revenue measure.

    Returns one row per ``document_key``, ``table_pos``, ``row_pos`` and ``year``, with the ``kind``, line ``name``,
    unscaled ``value`` and ``scale``. The value is the first amount under the year header, which skips currency symbols,
    percentage shares and changes. The name is the last text cell before the year columns that is not a row group label.
    """
    table_key = [*document_key, "table_pos"]
    reversed_lead = F.reverse("lead")
    breakdown_tables = (
        tables.filter(~extract_first_match(reversed_lead, is_revenue).eqNullSafe(False))
        .withColumn("kind", evaluate_once(extract_first_match(reversed_lead, kind_of)))
        .filter("kind IS NOT NULL")
    )
    cells = with_table_metadata(breakdown_tables).select(
        *table_key, "kind", "scale", "plain_text", F.inline("cells")
    )
    body_cells = _get_cells_below_header(cells, table_key)

    spanning_labels = F.filter(
        "labels",
        lambda label: F.col("col_pos").between(label["col_pos"], label["last_col"]),
    )
    # In plain-text tables a blank amount produces no cell, so short rows are aligned to the header by right edge.
    edge_distances = F.expr(
        "transform(labels, label -> struct(abs(label.edge - edge), label.year AS year))"
    )
    align_by_edge = F.expr(
        "plain_text AND col_pos > 0 AND last_in_row < labels[0].last_in_row"
    )
    year = F.when(align_by_edge, F.array_min(edge_distances)["year"]).otherwise(
        F.get(spanning_labels, 0)["year"]
    )
    is_name_cell = F.expr(r"col_pos < labels[0].col_pos AND cell_text RLIKE r'\p{L}'")
    name_cell = F.max(
        F.when(is_name_cell, F.struct(F.col("row_span") == 1, "col_pos", "cell_text"))
    )
    # A row group label or a name-only row can set the measure for that row and the following ones.
    revenue_flag = F.when(
        F.expr("col_pos = 0 AND (last_in_row = 0 OR name != cell_text)"),
        is_revenue(F.col("cell_text")),
    )
    return (
        body_cells.withColumn(
            "name",
            name_cell.over(Window.partitionBy(*table_key, "row_pos"))["cell_text"],
        )
        .withColumn(
            "is_revenue",
            F.last(revenue_flag, True).over(
                Window.partitionBy(*table_key).orderBy("row_pos")
            ),
        )
        .filter("is_revenue IS NOT FALSE")
        .withColumns(
            {
                "name": strip_footnote_marker("name"),
                "year": year,
                "value": parse_money("cell_text"),
            }
        )
        .dropna(subset=["name", "year", "value"])
        .groupBy(*table_key, "kind", "row_pos", "year", "name", "scale")
        .agg(F.min_by("value", "col_pos").alias("value"))
    )


def select_exhibit_tables(reports: DataFrame, revenue_lines: DataFrame) -> DataFrame:
    """For each annual report and kind, return the lines of the first matching table in the latest exhibit that has one.

    ``adds_up`` is true if the year's lines sum to within 1% of the reported total, and null if there is no total.
    """
    latest_exhibit_window = Window.partitionBy("filing_url", "kind").orderBy(
        F.desc("exhibit_id"), "table_pos"
    )
    year_window = "OVER (PARTITION BY filing_url, kind, year)"
    total_expr = f"max(IF(is_total, value, NULL)) {year_window}"
    return (
        reports.join(revenue_lines, ["cik", "accession_folder"])
        .withColumns(
            {
                "choice": F.rank().over(latest_exhibit_window),
                "is_total": is_total_line("name"),
            }
        )
        .filter("choice = 1")
        .selectExpr(
            *(
                "filing_url",
                "kind",
                "row_pos",
                "year",
                "cik",
                "filing_date",
                "exhibit_id",
                "name",
                "value",
                "scale",
            ),
            f"CAST(value * scale AS {TOTAL}) AS revenue",
            "is_total",
            f"100 * abs(sum(IF(is_total, 0, value)) {year_window} - {total_expr}) <= abs({total_expr}) AS adds_up",
        )
    )


def _get_cells_below_header(cells: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Return the cells below each table's first row of years, with that row's ``labels`` ordered left to right."""
    table_window = Window.partitionBy(*table_key)
    row_window = Window.partitionBy(*table_key, "row_pos")
    year_text = F.regexp_extract(
        F.regexp_replace("cell_text", FOOTNOTE_MARKER_PATTERN, ""),
        YEAR_SUFFIX_PATTERN,
        1,
    )
    label = F.expr(
        "struct(col_pos, col_pos + col_span - 1 AS last_col, edge, last_in_row, year)"
    )
    is_label = F.expr("row_pos = header_row AND year IS NOT NULL")
    return (
        cells.repartition(*table_key)
        .withColumn("year", F.when(F.col("col_pos") > 0, year_text.try_cast("int")))
        .withColumns(
            {
                "edge": F.sum("width").over(row_window.orderBy("col_pos")),
                "last_in_row": F.max("col_pos").over(row_window),
            }
        )
        .withColumn(
            "header_row",
            F.min(F.expr("IF(year IS NULL, NULL, row_pos)")).over(table_window),
        )
        .withColumn(
            "labels",
            F.sort_array(F.collect_list(F.when(is_label, label)).over(table_window)),
        )
        .filter("row_pos > header_row")
    )
