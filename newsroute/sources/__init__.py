"""Readers and writers for the five shapes the workload moves around:
search-result pages, the labelled corpus, the section dictionary, the
prediction log and the message topic."""
