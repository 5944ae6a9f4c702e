"""quarry: Spark-native jobs for review directories, text corpora, co-authorship
graphs, model training and post feeds.

Layout:

* ``quarry.sources``   readers and writers for tables, text, delimited dumps,
                       dated file trees, sequence files and LIBSVM lines.
* ``quarry.functions`` column expressions shared by many jobs (star parsing,
                       tokenizers, post-text cleaning, event-time parsing).
* ``quarry.operators`` DataFrame-in, DataFrame-out building blocks: review
                       reports, text statistics, graph algorithms, features,
                       splits, metrics and model wrappers.
* ``quarry.plans``     end-to-end jobs: each takes ``(spark, base_dir)``, reads
                       the input tables below ``base_dir`` and returns the
                       result DataFrame.
* ``quarry.streaming`` Structured Streaming jobs over the post feed.
"""

__all__ = ["session"]
