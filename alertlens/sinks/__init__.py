"""Writers: versioned document folders, bulk index files and bus records."""
