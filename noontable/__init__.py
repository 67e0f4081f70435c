"""Restaurant menu snapshots, lunch polls and their analytics on Apache Spark."""
