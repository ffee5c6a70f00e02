"""DataFrame -> DataFrame operators of the collector and the refine job."""
