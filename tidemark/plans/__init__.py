"""Jobs over the stored shop tables, each a function ``(spark, folder) -> DataFrame``.

``windows``: windowed counts, visitors, rankings, sessions, count windows.
``joins``: checkout/click joins, co-groups, enrichment, payment reconciliation, hourly funnel.
``clicks``: filters, projections, explodes, routing, unions, line parsing, sink payloads.
``running``: per-arrival running aggregates and text tokens.
``lateness``: watermark audits, lateness classes, final results of watermarked streams.
``timers``: event-time and processing-time timers, periodic reports.
``custom``: placement, parallel sources and user functions.
``streams``: Structured Streaming jobs run to the end of a replayed input.
"""
