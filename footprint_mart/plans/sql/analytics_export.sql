-- include operators/sorted_extract
