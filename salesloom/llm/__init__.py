"""Text corpus preprocessing for language model training. See the README in this directory.

The rest of the library does not depend on this package.
"""
