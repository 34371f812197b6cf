"""Reports and analyses, implemented as DataFrame transformations."""
