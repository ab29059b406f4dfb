"""Writers: versioned publishing with key checks, and the tab-separated, CSV and JSON renderings."""
