"""A Katz backoff language model whose tables are partitioned across the cluster."""
