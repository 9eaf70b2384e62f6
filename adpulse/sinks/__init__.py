"""Writers: keyed stores, audience tables, topic archives, console, JDBC."""
