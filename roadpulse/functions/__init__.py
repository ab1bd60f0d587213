"""Row-wise column expressions. None of them trigger a shuffle or a Spark job."""
