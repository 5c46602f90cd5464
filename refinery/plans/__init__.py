"""Composite jobs: the Bronze, Silver and Gold stages, all layers in one run, the BI bundle."""
