"""Readers and writers: text folders, matrix text files, SequenceFiles, catalog tables and JDBC."""
