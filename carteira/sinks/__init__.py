"""Writers: the raw snapshot store, the refined table and quality results."""
