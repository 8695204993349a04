"""End-to-end jobs: each reads its inputs, writes its outputs and returns its main result.

Every job takes `(spark, inputs)`, where `inputs` is a directory of Parquet tables or an `Inputs` instance.
Jobs that write also take `out_dir`. A `*_sql` module is the SQL implementation of its sibling module.
"""
