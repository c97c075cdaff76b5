"""Writers: files, relational tables, the keyed report store and message topics."""
