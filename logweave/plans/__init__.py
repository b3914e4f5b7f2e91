"""The analytics jobs. Each job is a function of ``(spark, base_dir)`` that reads the
stored tables below ``base_dir`` and returns a DataFrame; a job with an exact result keeps
its SQL statement (for DuckDB over the same tables) beside it as a ``*_SQL`` constant.

* ``behaviors``      hot items per sliding window, ranking report, product and category counts, funnel
* ``access_reports`` access-log totals, segments, top records, quality figures, routing, daily mixes
* ``access_enrich``  IP regions, domain owners (current and as of event time), block lists, reports
* ``access_windows`` running totals, sessions, lateness and event/arrival-time windows (batch forms)
* ``stream_windows`` the window jobs as streams
* ``streams``        page views, filters, relays, word totals, recoverable counts, keyed sinks, ingest
* ``topics``         sales parsing, upserts, folds and rankings; word counts; consumer offsets
* ``sensors``        alert split, window means and maxima, sessions, count windows, sample, export
* ``phone``          traffic lines: totals, rejects, prefix buckets, ranking
* ``metrics``        typed cluster metric snapshots, daily figures, as-of and range lookups
* ``catalog``        partition retention and inventory, reporting months, lookups, data dictionary
* ``micro_batches``  per-batch counts, SQL per batch, add/retract changelog
* ``live_joins``     joins of live streams on shared keyed state
* ``text``, ``orders``, ``engine_logs``  synonyms and segmentation; co-partitioned join; event-log metrics
"""
