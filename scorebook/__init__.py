"""scorebook: season reports over ball-by-ball cricket data and a sales-to-ledger
posting pipeline, written as Spark DataFrame jobs.

* :mod:`scorebook.functions` -- column rules (ball classification, dates, ratios, file keys)
* :mod:`scorebook.operators` -- domain-free operators (gap-free numbering, running totals, upserts)
* :mod:`scorebook.sources`   -- declared-schema readers and the writers of every output
* :mod:`scorebook.plans`     -- the reports and the posting job as DataFrame -> DataFrame functions
* :mod:`scorebook.streaming` -- Structured Streaming jobs over arriving files and notifications
* :mod:`scorebook.jobs`      -- ready-to-run jobs: read the tables under a data folder, return the result
"""

__version__ = "0.1.0"
