"""trilex: trigram next-word models built as Spark DataFrame plans.

The package reads counted three-word sequences (or raw prose), sets malformed
records aside, derives word and word-pair totals, scores every observed
trigram by blending trigram, bigram and unigram evidence, and publishes each
two-word context's continuations best first.

Sub-packages:

- ``functions``  column expressions: line parsing, word order, weights
- ``sources``    readers for corpus lines, saved count and score tables, prose
- ``sinks``      text writers for count, unigram, score and ranked-model tables
- ``operators``  DataFrame -> DataFrame building blocks (counts, joins, ranks)
- ``plans``      whole jobs and reports over a folder of tables
- ``streaming``  Structured Streaming versions of the ingestion and lookups
"""

__version__ = "0.1.0"
