"""Jobs: each reads the feeds under a root folder, runs operators and returns
(or publishes) the result. Every job takes ``(spark, root)`` first."""
