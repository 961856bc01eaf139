"""Readers and writers: landed tables, topic records, tick table, JDBC."""
