"""Batch and streaming analytics on Spark for text corpora, labelled matrices and warehouse tables.

Subpackages:

* ``functions`` - column expressions: the tokenizer, matrix-line parsing, salary parsing,
  and the SQL functions ``concat_stars`` and ``salary_grade``.
* ``operators`` - DataFrame-to-DataFrame operators: word counts, matrix transpose and products,
  validation, ordering with positions, text projections.
* ``sources`` - readers and writers: text folders, matrix text files, SequenceFiles,
  catalog tables and JDBC.
* ``plans`` - whole jobs over named tables in a folder, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs: running word counts and streamed product requests.
"""

__version__ = "0.1.0"
