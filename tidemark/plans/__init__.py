"""Reports as pure DataFrame transforms: Gold trip metrics, audit views, news and Bronze profiles."""
