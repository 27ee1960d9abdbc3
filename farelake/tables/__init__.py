"""Table storage: namespaces, layouts and writes that can be retried after a failure."""
