"""Composable DataFrame transformations used by the detectors in ``plans``."""
