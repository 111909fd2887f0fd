"""Streaming jobs that extract figures from new documents and update the search index."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from finloom.functions.models import EmbeddingModel
from finloom.jobs.documents import PDF
from finloom.operators.documents import (
    Decoder,
    chunk_documents,
    embed_chunks,
    explode_pages,
    parse_documents,
    concat_pages,
)
from finloom.operators.extraction import FILING_FIELDS, Field, extract_fields
from finloom.operators.versions import upsert
from finloom.session import run_concurrently, ensure_min_partitions
from finloom.sources.incremental import AppendTable, MergeTable
from finloom.sources.landing import Landing
from finloom.sources.location import Location
from finloom.streaming.job import StreamJob, cached

REPORT_TYPES = ("10k", "10q", "earning_releases")
DOCUMENT_KEY_COLUMNS = ["ticker", "doc_type", "fiscal_year", "fiscal_quarter"]


class ExtractionStream(StreamJob):
    """Appends each new file's ``pages`` and its extracted ``figures``. An unreadable file is marked as failed."""

    def __init__(
        self,
        folder: Location,
        landing: Landing,
        doc_types: Sequence[str] = REPORT_TYPES,
        fields: Sequence[Field] = FILING_FIELDS,
        decoder: Decoder | None = None,
    ):
        super().__init__(folder)
        self.landing = landing
        self.sources = [f"docs/{name}" for name in doc_types]
        self.fields, self.decoder = fields, decoder
        self.pages = AppendTable(folder / "pages")
        self.figures = AppendTable(folder / "figures")

    def check_source(self) -> None:
        self.landing.require_streamable(self.sources, PDF)

    def arrivals(self) -> DataFrame:
        """Return the input stream of PDF files for the configured document types."""
        return self.landing.binary_files(self.sources, PDF, stream=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_documents(batch, self.decoder)) as parsed_df:
            run_concurrently(
                self.folder.spark,
                [
                    lambda: self.pages.append(explode_pages(parsed_df), batch_id),
                    lambda: self.figures.append(
                        extract_fields(concat_pages(parsed_df), self.fields), batch_id
                    ),
                ],
            )


class IndexStream(StreamJob):
    """Maintains the chunks and embeddings of each document's latest upload in ``index``.

    ``uploads`` tracks the latest upload per document. The index alone is not enough: an upload with no
    text produces no chunks, so an older, late-arriving upload would replace it.
    """

    def __init__(self, folder: Location, model: EmbeddingModel | None = None):
        super().__init__(folder)
        self.model = model
        self.uploads = MergeTable(
            folder / "uploads", [*DOCUMENT_KEY_COLUMNS, "unplaced_id"]
        )
        self.index = MergeTable(folder / "index", ["doc_id", "chunk_no"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.index.holds(batch_id):
            return
        # Add doc_id to the merge key when ticker or fiscal year is missing, so the document cannot replace another.
        fallback_key = when(
            isnull("ticker") | isnull("fiscal_year"), col("doc_id")
        ).alias("unplaced_id")
        upsert_latest = partial(
            upsert, keys=self.uploads.keys, version=["ingested_at", "doc_id"]
        )
        with cached(ensure_min_partitions(batch)) as documents:
            self.uploads.merge(
                documents.select(
                    *DOCUMENT_KEY_COLUMNS, fallback_key, "ingested_at", "doc_id"
                ),
                upsert_latest,
                batch_id,
            )
            superseded_ids, current_ids = (
                uploads.select("doc_id") for uploads in self.uploads.changes(batch_id)
            )
            chunks = chunk_documents(
                documents.join(current_ids, "doc_id", "left_semi"),
                ["doc_id", *DOCUMENT_KEY_COLUMNS],
            )
            self.index.write(embed_chunks(chunks, self.model), superseded_ids, batch_id)
