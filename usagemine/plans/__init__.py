"""End-to-end jobs: one function per job, taking a session and the folder of tables.

``launch_jobs``    the typed execution log: profiles, matrices, co-execution rules, workflows
``log_file_jobs``  raw execution-log lines: parsing, quarantine, rules with a PMML model, matrices, patterns
``job_jobs``       job accounting exports: decoding, rejects, usage reports, modules, hosts, cores, rules
``dump_jobs``      SQL dumps of the job table: parsing with the column listing, incomplete rows, usage
``order_jobs``     the same basket and sequence analyses over orders, line items and event streams
``pattern_sql``    DuckDB statements of frequent sequential patterns, used by the tests
"""
