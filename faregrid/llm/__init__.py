"""Operators that prepare text documents as training data: deduplication, language and quality
filters, personal data, licences, benchmark leaks, source mixing, token counts and token files."""
