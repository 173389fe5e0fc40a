"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

The jobs must accept late rows and detect duplicates however late they arrive, so no watermark could ever evict
their state. Deduplication state is therefore kept in warehouse tables (ledgers) rather than on the executors.
A ledger is used only to identify the new rows in a batch. Only those rows update the results, and only for the
affected hours, windows or users. Replaying a batch after a failure is idempotent.
"""
