from martwright.cli import main

main()
