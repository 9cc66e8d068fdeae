"""Column expressions. None runs Python on the executors or depends on the session's time zone."""
