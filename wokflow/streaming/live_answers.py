"""Streaming search using the recipes and profiles that are current when each request arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wokflow.operators import catalog, chat, profiles, records, search
from wokflow.session import materialize
from wokflow.sources import files
from wokflow.sources.appends import read_or_empty
from wokflow.streaming.answers import RECORD_SCHEMA
from wokflow.streaming.sinks import for_each_batch
from wokflow.streaming.upserts import get_catalog_table, get_style_table


class LiveSearchStream:
    """A stream that maintains catalog and style tables under `folder` and publishes one result per search.

    `read_documents` returns the current recipe store contents; documents must arrive in `doc_id` order.
    Completed steps are skipped when a micro-batch is replayed, so published results never change.
    """

    def __init__(
        self, read_documents: Callable[[], DataFrame], codes: DataFrame, folder: str
    ):
        self._spark = codes.sparkSession
        self._read_documents = read_documents
        self._codes = codes
        self._catalog = get_catalog_table(self._spark, f"{folder}/live_catalog")
        self._styles = get_style_table(self._spark, f"{folder}/live_styles")
        self._outbox = f"{folder}/live_outbox"
        self._shortlists = self._last_doc_id = None

    def run(self, events: DataFrame, stored_profiles: DataFrame) -> DataFrame:
        """Process the `events` stream and return all result records published so far."""
        self._styles.start_from(profiles.stored_styles(stored_profiles))
        self._last_doc_id = self._catalog.read().agg(F.max("last_doc_id")).first()[0]
        # Events can be redelivered arbitrarily late, so deduplication state never expires.
        relevant_events = chat.with_intent(
            events.filter(col("kind").isin("text", "form")), self._codes
        )
        relevant_events = relevant_events.filter(
            (col("kind") == "form") | (col("intent") == "ingredient")
        )
        for_each_batch(
            relevant_events.dropDuplicates(["event_id"]), self._handle, self._outbox
        )
        return read_or_empty(self._spark, self._outbox, RECORD_SCHEMA)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        output_path = f"{self._outbox}/batch-{batch_id}"
        self._take_new_documents(batch_id)
        updates = profiles.style_updates(batch_df)
        if not files.is_write_complete(self._spark, output_path):
            requests = chat.ingredient_requests(batch_df.filter(col("kind") == "text"))
            self._answer(requests, updates).write.parquet(output_path, mode="overwrite")
        self._styles.upsert(updates, batch_id)

    def _take_new_documents(self, batch_id: int) -> None:
        """Load documents incrementally by `doc_id`, rebuilding cached shortlists only if new documents arrived."""
        documents = self._read_documents()
        if self._last_doc_id is not None:
            documents = documents.filter(col("doc_id") > self._last_doc_id)
        if not self._catalog.has_batch(batch_id):
            self._catalog.upsert(
                catalog.build_catalog_entries(documents, self._codes), batch_id
            )
            if (max_doc_id := documents.agg(F.max("doc_id")).first()[0]) is not None:
                self._shortlists, self._last_doc_id = None, max_doc_id
        if self._shortlists is None:
            self._shortlists = materialize(
                search.shortlists(self._catalog.read(), styles=None)
            )

    def _answer(self, requests: DataFrame, updates: DataFrame) -> DataFrame:
        user_styles = self._styles.read().join(
            requests.select("user_id").distinct(), "user_id", "left_semi"
        )
        results = search.answer_styled(
            profiles.styles_as_of(requests, user_styles, updates),
            self._shortlists,
            self._codes,
        )
        results = results.withColumnRenamed("event_id", "request_id")
        return records.as_result_records(
            results, "request_id", "form_event_id", "recipes"
        )
