"""Extracting HTML tables from fetched web pages, on the executors.

Each page is parsed independently inside an Arrow-batched ``mapInPandas``
with the standard library HTML parser, so the work spreads over as many
tasks as there are page partitions. The output is long form - one row per
grid position - so widening, filtering and joining stay in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.workers import ship_by_value

ship_by_value(__name__)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("value", T.StringType()),
    ]
)
SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("rows", T.IntegerType()),
    ]
)


def _parse_tables(html: str):
    """Return a list of tables; each is (row_count, {(row, col): (is_header, text)}).

    A cell with colspan c and rowspan r fills c columns in each of r rows,
    starting at the first free column of its row. Cell text has tags
    and the content of scripts and style sheets removed, character references decoded and whitespace runs collapsed.
    """
    import re
    from html.parser import HTMLParser

    space = re.compile(r"[ \t\n\r\f\v]+")

    def span(attrs, name):
        for key, val in attrs:
            if key == name:
                try:
                    return max(1, int(str(val).strip()))
                except ValueError:
                    return 1
        return 1

    class Tables(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.done = []
            self.stack = []
            self.hidden = False

        def handle_starttag(self, tag, attrs):
            if tag in ("script", "style"):
                self.hidden = True
            elif tag == "table":
                table = {"rows": 0, "grid": {}, "row": -1, "cell": None}
                self.done.append(table)
                self.stack.append(table)
            elif not self.stack:
                return
            elif tag == "tr":
                t = self.stack[-1]
                self._close_cell(t)
                t["row"] = t["rows"]
                t["rows"] += 1
            elif tag in ("td", "th"):
                t = self.stack[-1]
                self._close_cell(t)
                if t["row"] < 0:
                    t["row"] = t["rows"]
                    t["rows"] += 1
                t["cell"] = {"th": tag == "th", "text": [], "rs": span(attrs, "rowspan"), "cs": span(attrs, "colspan")}

        def handle_endtag(self, tag):
            if tag in ("script", "style"):
                self.hidden = False
            if not self.stack:
                return
            t = self.stack[-1]
            if tag in ("td", "th", "tr"):
                self._close_cell(t)
            elif tag == "table":
                self._close_cell(t)
                self.stack.pop()

        def handle_data(self, data):
            # The text of a table inside a cell is part of that cell's text.
            for table in self.stack if not self.hidden else []:
                if table["cell"] is not None:
                    table["cell"]["text"].append(data)

        def _close_cell(self, t):
            cell = t["cell"]
            if cell is None:
                return
            t["cell"] = None
            text = space.sub(" ", "".join(cell["text"])).strip(" ")
            grid, r = t["grid"], t["row"]
            c = 0
            while (r, c) in grid:
                c += 1
            for dr in range(cell["rs"]):
                for dc in range(cell["cs"]):
                    grid.setdefault((r + dr, c + dc), (cell["th"], text))

    parser = Tables()
    parser.feed(html or "")
    parser.close()
    return [(t["rows"], t["grid"]) for t in parser.done]


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {name: [] for name in ("page_id", "table_idx", "row_idx", "col_idx", "is_header", "value")}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for t_idx, (_, grid) in enumerate(_parse_tables(html)):
                for (r, c), (is_th, text) in sorted(grid.items()):
                    out["page_id"].append(page_id)
                    out["table_idx"].append(t_idx)
                    out["row_idx"].append(r)
                    out["col_idx"].append(c)
                    out["is_header"].append(is_th)
                    out["value"].append(text)
        if out["page_id"]:
            yield pd.DataFrame(out)


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"page_id": [], "table_idx": [], "rows": []}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for t_idx, (rows, _) in enumerate(_parse_tables(html)):
                out["page_id"].append(page_id)
                out["table_idx"].append(t_idx)
                out["rows"].append(rows)
        if out["page_id"]:
            yield pd.DataFrame(out)


def html_table_cells(pages: DataFrame) -> DataFrame:
    """Every grid position of every table of every page, in long form."""
    return pages.select("page_id", "html").mapInPandas(_cells, CELL_SCHEMA)


def html_table_shapes(pages: DataFrame) -> DataFrame:
    """Number of rows (tr elements) of every table of every page."""
    return pages.select("page_id", "html").mapInPandas(_shapes, SHAPE_SCHEMA)


def table_as_rows(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Widen one table per page: each data row becomes a map from its
    header-row text to its cell text (page_id, row_idx, cells)."""
    headers = (
        cells.filter(F.col("row_idx") == header_row)
        .groupBy("page_id", "table_idx", F.col("value").alias("header"))
        .agg(F.min("col_idx").alias("col_idx"))
    )
    data = cells.filter(F.col("row_idx") != header_row)
    keyed = data.join(headers, ["page_id", "table_idx", "col_idx"], "inner")
    return keyed.groupBy("page_id", "table_idx", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("header", "value"))).alias("cells")
    )
