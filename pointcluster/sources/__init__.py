"""Readers and writers: tables, labelled CSV lines, ``(x,y)`` text, synthetic points."""
