"""Operators for preparing large text corpora: tokens, quality, copies, licences, secrets, mixing, search."""
