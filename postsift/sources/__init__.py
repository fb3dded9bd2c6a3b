"""Readers for post tables, word lists, language samples and raw export lines."""
