from lanetrace.cli import main

main()
