"""Layout analysis for parsed documents: headings, paragraphs, lists, remarks and table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from finloom.functions.columns import bind_once
from finloom.functions.text import CITATION, lines, full_match, strip
from finloom.operators.documents import unreadable_files

# Matches "label: value" unless the value looks like a sentence (a lowercase word followed by ., ! or ?).
LABELLED_VALUE = r"[A-Za-z][A-Za-z -]*+\s*:(?!.*\s\p{Ll}++[.!?](?:\s|\z))\s*\S.*"


def _lines_with_pages(pages: Column) -> Column:
    def split_page(page: Column, index: Column) -> Column:
        return transform(
            lines(page),
            lambda line: struct((index + 1).alias("page_no"), line.alias("line")),
        )

    return flatten(transform(pages, split_page))


def _split_at_headings(entries: Column) -> Column:
    """Split a document's lines into ``(start, members)`` sections, starting at the first line and each heading."""
    starts = transform(
        entries,
        lambda entry, index: when(
            (index == 0) | entry["line"].startswith("## "), index
        ),
    )

    def build_sections(starts: Column) -> Column:
        def slice_section(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(entries))
            return struct(
                start.alias("start"),
                F.slice(entries, start + 1, end - start).alias("members"),
            )

        return transform(starts, slice_section)

    return bind_once(array_compact(starts), build_sections)


def _parse_table_cells(line: Column) -> Column:
    """Split a table row into cells. Return null if the line is not a table row."""
    row = strip(line)
    delimited_cells = when(row.rlike(r"\A\||\t"), split(btrim(row, lit("|")), r"[|\t]"))
    return transform(
        delimited_cells.when(full_match(row, LABELLED_VALUE), split(row, ":", 2)),
        lambda cell: strip(cell),
    )


def _block_type(line: Column) -> Column:
    return (
        when(line.startswith("## "), "heading")
        .when(line.startswith("- "), "list_item")
        .when(line.rlike(rf"\A{CITATION}"), "remark")
        .when(_parse_table_cells(line).isNotNull(), "table_row")
        .otherwise("paragraph")
    )


def layout_blocks(parsed: DataFrame) -> DataFrame:
    """Return one block per non-blank line from ``parse_documents``, with its page, section and ``block_type``.

    Table rows (``label: value`` lines, or lines delimited by ``|`` or tabs) also have ``cells``.
    Sections can span pages. An unreadable file produces a single block containing its error message.
    """
    first_line = col("members")[0]["line"]
    line = col("entry.line")
    blocks = (
        parsed.select(
            "path",
            "doc_type",
            inline(bind_once(_lines_with_pages(col("pages")), _split_at_headings)),
        )
        .withColumn(
            "section",
            when(first_line.startswith("## "), strip(substr(first_line, lit(4)))),
        )
        .select("*", posexplode("members").alias("offset", "entry"))
        .where(strip(line) != "")
        .withColumn("block_type", _block_type(line))
        .select(
            "path",
            "doc_type",
            "entry.page_no",
            (col("start") + col("offset") + 1).alias("line_no"),
            "section",
            "block_type",
            strip(regexp_replace(line, r"\A(?:## |- )", "")).alias("text"),
            when(col("block_type") == "table_row", _parse_table_cells(line)).alias(
                "cells"
            ),
        )
    )
    failures = unreadable_files(parsed).withColumnRenamed("error", "text")
    failures = failures.withColumns(
        {"page_no": lit(0), "line_no": lit(0), "block_type": lit("unreadable")}
    )
    return blocks.unionByName(failures, allowMissingColumns=True)
