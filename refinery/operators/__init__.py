"""DataFrame -> DataFrame operators of the Bronze, Silver and Gold layers and the reports."""
