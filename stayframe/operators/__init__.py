"""DataFrame operators that are resilient to data skew from hot keys."""
