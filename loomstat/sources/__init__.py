"""Readers and writers: text lines, raw weather lines, key-value text, SequenceFiles."""
