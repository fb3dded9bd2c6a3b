"""postsift: profile, clean and classify short social-media posts on Apache Spark.

Every step is a Spark DataFrame or Column expression, so the same code runs on a
laptop in local mode and on a cluster reading very large post exports.
"""

__version__ = "0.1.0"
